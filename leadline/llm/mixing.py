"""Mixing sources to target weights with dependent rounding.

Each source gets a target of words and each of its documents the same expected
number of copies, target over source size.  Whole copies are certain.  The
fractional copies are settled by the pivotal method: two documents pair their
probabilities and a random draw moves mass between them until one is at 0 or 1;
the other goes on with the rest.  The expected copies of every document are exact,
and their sum per source stays what it was.

The draws form a reduction tree.  A task settles blocks of about ``FAN_IN`` documents
of one source with similar sizes and passes on one undecided document per block; the
next level settles those, until one is left per source.  No source, however large, is
gathered in one place.  Draws are hashes of ids, so reruns agree.

Everything is DataFrame code.  Null sizes count as 0, and a null source is a source
of its own, last in order.  Repeated rows share one draw and one number of copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import saved_table

FAN_IN = 64
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """``source, source_size, target``: ``share`` of all words, dealt out by weight.

    ``weights`` go to the sources in order of their names, again and again.  No target
    exceeds ``limit`` times its source's size; what it would exceed goes to the others by
    weight.  That is one common level: each source gets its weight times the level, or its
    limit.  The level is the highest among those found by capping the tightest sources first.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                          (F.pmod(F.row_number().over(named) - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    sources = sources.withColumn("most", limit * F.col("source_size"))
    tight = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    capped = F.coalesce(F.sum("most").over(tight.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(tight.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - capped) / open_weight
    return (sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("most", F.col("weight") * F.col("level")).alias("target")))


def _settle(units: Column, level: int) -> Column:
    """Settle a block in order: ``held`` is the undecided unit, ``done`` the others with their extra copy."""

    def pair(state: Column, unit: Column) -> Column:
        held, done = state["held"], state["done"]
        total = held["p"] + unit["p"]
        low = total < 1
        draw = F.pmod(F.xxhash64(held["id"], unit["id"], F.lit(level)), F.lit(1 << 52)) / float(1 << 52)
        held_wins = F.when(low, draw * total < held["p"]).otherwise(draw * (2 - total) < 1 - unit["p"])
        settled, going = low == held_wins, F.when(low, total).otherwise(total - 1)
        out = F.when(settled, unit).otherwise(held).withField("p", F.when(low, 0.0).otherwise(1.0))
        return F.struct(F.when(settled, held).otherwise(unit).withField("p", going).alias("held"),
                        F.concat(done, F.array(out)).alias("done"))

    first = F.struct(units[0].alias("held"), F.slice(units, 1, 0).alias("done"))
    return F.aggregate(F.slice(units, F.lit(2), F.size(units)), first, pair)


def _blocks(units: DataFrame, group: list[str], level: int) -> DataFrame:
    """``held`` and ``done`` for blocks of about ``FAN_IN`` units of one group, in order of size."""
    counts = units.groupBy(*(F.col(g).alias(f"of_{g}") for g in group)).agg(
        F.ceil(F.count(F.lit(1)) / FAN_IN).alias("blocks"))
    block = F.pmod(F.xxhash64("unit.id", F.lit(level)), F.col("blocks")).alias("block")
    dealt = units.join(counts, [F.col(g).eqNullSafe(F.col(f"of_{g}")) for g in group]).select(*group, "unit", block)
    packed = dealt.groupBy(*group, "block").agg(F.sort_array(F.collect_list("unit"), asc=False).alias("units"))
    return saved_table(packed.select("source", _settle(F.col("units"), level).alias("s")).select("source", "s.*"))


def mix_sources(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                limit: float = 2.0) -> DataFrame:
    """``id, source, size, source_size, target, copies`` for each row of ``sizes`` (``id, source, size``)."""
    sizes = saved_table(sizes.select("id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size")))
    targets = source_targets(sizes, weights, share, limit)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = saved_table(targets.withColumn("whole", F.floor(rate).cast("int")).withColumn("p", rate - F.floor(rate)))
    units = (sizes.groupBy("source", "id", "size").agg(F.count(F.lit(1)).cast("int").alias("rows"))
             .join(rates.select(F.col("source").alias("name"), "p"), F.col("source").eqNullSafe(F.col("name")))
             .select("source", F.log2(F.col("size") + 1).cast("int").alias("scale"),
                     F.struct("size", F.xxhash64("id").alias("order"), "id", "rows", "p").alias("unit")))
    blocks = _blocks(units, ["source", "scale"], 0)
    settled = blocks.select("source", F.explode("done").alias("unit"))
    level = 1
    while not blocks.groupBy("source").count().filter("count > 1").isEmpty():
        blocks = _blocks(blocks.select("source", F.col("held").alias("unit")), ["source"], level)
        settled = settled.unionByName(blocks.select("source", F.explode("done").alias("unit")))
        level += 1
    chance = F.pmod(F.xxhash64("unit.id", F.lit(-1)), F.lit(1 << 52)) / float(1 << 52)
    last = blocks.select("source", F.col("held").alias("unit")).withColumn(
        "unit", F.col("unit").withField("p", (chance < F.col("unit.p")).cast("double")))
    decided = settled.unionByName(last).select("source", "unit.*", F.explode(F.sequence(F.lit(1), F.col("unit.rows"))))
    return (decided.join(rates.drop("p").withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
            .select("id", "source", "size", "source_size", "target", (F.col("whole") + F.col("p")).cast("int").alias("copies")))


def repeat_documents(docs: DataFrame, key: str, copies: DataFrame, source: str = "source", text: str = "text") -> DataFrame:
    """Rows of ``docs`` as often as the mix takes them.

    ``copies`` comes from :func:`mix_sources` over the same rows, with :func:`word_count` as
    size.  All three columns decide, as an id can stand for several documents.
    """
    taken = copies.filter("copies > 0").select(F.struct("id", "source", "size").alias("_unit"), "copies").distinct()
    unit = F.struct(F.col(key).alias("id"), F.col(source).alias("source"), word_count(text).alias("size"))
    return (docs.withColumn("_own", unit).join(taken, F.col("_own").eqNullSafe(F.col("_unit")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*(docs[c] for c in docs.columns)))
