"""Analytics jobs: sketches, identity resolution and answer propensity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import identity as ID
from ..operators import propensity as PR
from ..operators import sketches as SK
from ..session import checkpoint_dir
from ..sources.tables import Tables

PROPENSITY_CUTOFF = dt.date(2026, 6, 1)


def approx_distinct_phones_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct dialed numbers per campaign."""
    return SK.approx_distinct_phones(Tables(spark, tables_dir).dialer_calls)


def approx_wrap_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 wrap-up time of answered calls per campaign."""
    return SK.approx_wrap_quantiles(Tables(spark, tables_dir).dialer_calls)


def identity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and phone keys grouped into persons by transitive closure.

    Needs ``spark.checkpoint.dir`` (shared storage) for the per-round checkpoints.
    """
    checkpoint_dir(spark)
    t = Tables(spark, tables_dir)
    sources = [
        ID.pairs_from(t.lead_sheets, "email", ["phone", "phone_1", "phone_2", "phone_alt", "celular"]),
        ID.pairs_from(t.buyers, "email", ["celular"]),
        ID.pairs_from(t.applicants, "email", ["phone"]),
        ID.pairs_from(t.subscribers, "email", [_concat("ddd", "phone"), _concat("ddd", "phone_alt")]),
    ]
    edges, nodes = sources[0]
    for e, n in sources[1:]:
        edges, nodes = edges.unionByName(e), nodes.unionByName(n)
    return ID.resolve_identities(edges, nodes)


def _concat(a: str, b: str):
    return F.concat(F.col(a), F.col(b))


def answer_propensity_model(spark: SparkSession, tables_dir: str,
                            cutoff: dt.date = PROPENSITY_CUTOFF) -> DataFrame:
    """Scores every call from ``cutoff`` on with its learned chance of being answered."""
    return PR.answer_propensity(Tables(spark, tables_dir).dialer_calls, cutoff)
