"""Identity resolution: e-mails and phones that occur together form one person.

The persons are the connected components of the graph of keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import digits_only, last_chars, normalize_email
from .components import connected_components


def email_key(c: Column | str) -> Column:
    e = normalize_email(c)
    return F.when(e != "", F.concat(F.lit("e:"), e))


def phone_key(c: Column | str) -> Column:
    p = last_chars(digits_only(c), 11)
    return F.when(F.length(p) == 11, F.concat(F.lit("p:"), p))


def pairs_from(df: DataFrame, email: Column | str, phones: Sequence[Column | str]) -> tuple[DataFrame, DataFrame]:
    """(edges, nodes) contributed by one source: each row links its e-mail to each phone."""
    e = email_key(email)
    ps = [phone_key(p) for p in phones]
    rows = df.select(e.alias("e"), F.array(*ps).alias("ps"))
    edges = (rows.select("e", F.explode("ps").alias("p"))
             .filter(F.col("e").isNotNull() & F.col("p").isNotNull())
             .select(F.col("e").alias("a"), F.col("p").alias("b")))
    nodes = rows.select(F.explode(F.array_union(F.array("e"), F.col("ps"))).alias("key")).filter(
        F.col("key").isNotNull())
    return edges, nodes


def resolve_identities(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``key, person_id, person_size``: person_id is the smallest key of the component."""
    label = connected_components(edges).select(F.col("node").alias("key"), F.col("component").alias("_m"))
    labelled = nodes.distinct().join(label, "key", "left").select(
        "key", F.coalesce("_m", "key").alias("person_id"))
    sizes = labelled.groupBy("person_id").agg(F.count(F.lit(1)).alias("person_size"))
    return labelled.join(sizes, "person_id").select("key", "person_id", "person_size")
