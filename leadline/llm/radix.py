"""Exact global ranks by a distributed radix sort, least significant digit first.

Every pass is a stable counting sort on one digit.  The rows lie in ``BLOCKS`` blocks
by their place so far.  A row's next place is the number of rows with a smaller
digit, plus those with its digit in earlier blocks, plus those before it in its
own block.  The first two come from a table of at most blocks times digits counts; the
last is a window over one block and digit.  So no task ever holds more than a block,
whatever the keys look like, and the rows are shuffled once a pass.

Each pass is written to the checkpoint folder; a lost executor repeats one pass at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import saved_table

BLOCKS = 4096
DIGIT_BITS = 12


def _digits(rows: DataFrame, keys: Sequence[Column]) -> list[Column]:
    """The digits that tell the rows apart, least significant first; ``keys`` begin with the most significant."""
    bounds = rows.agg(*(f(k).alias(f"{name}{i}") for i, k in enumerate(keys) for name, f in (("low", F.min), ("high", F.max)))).first()
    digits = []
    for i, key in reversed(list(enumerate(keys))):
        low, high = bounds[f"low{i}"] or 0, bounds[f"high{i}"] or 0
        digits += [F.shiftright(key - F.lit(low), shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)).cast("int")
                   for shift in range(0, (high - low).bit_length(), DIGIT_BITS)]
    return digits


def _counting_sort(rows: DataFrame, digit: Column, block_rows: int) -> DataFrame:
    """Move every row to its place in the stable order of ``digit``."""
    dealt = rows.withColumn("_digit", digit).withColumn("_block", F.expr(f"_place div {block_rows}"))
    counts = dealt.groupBy("_digit", "_block").agg(F.count(F.lit(1)).alias("n"))
    digits = counts.groupBy("_digit").agg(F.sum("n").alias("n"))
    before = (Window.unboundedPreceding, -1)
    smaller = digits.select("_digit", F.coalesce(F.sum("n").over(Window.orderBy("_digit").rowsBetween(*before)), F.lit(0)).alias("smaller"))
    earlier = F.coalesce(F.sum("n").over(Window.partitionBy("_digit").orderBy("_block").rowsBetween(*before)), F.lit(0))
    offsets = (counts.withColumn("earlier", earlier).join(smaller, "_digit")
               .select("_digit", "_block", (F.col("smaller") + F.col("earlier")).alias("_offset")))
    own = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("_place")) - 1
    placed = dealt.withColumn("_own", own).join(offsets, ["_digit", "_block"])
    return saved_table(placed.select(*(c for c in rows.columns if c != "_place"), (F.col("_offset") + F.col("_own")).alias("_place")))


def ranks(rows: DataFrame, keys: Sequence[Column], out: str = "rank") -> DataFrame:
    """Number the rows 1, 2, 3 ... in ascending order of ``keys``, long columns without nulls.

    The difference between a key's largest and smallest value must fit a long.  Rows that
    are equal in all keys get neighbouring ranks in an order of their own.
    """
    total = rows.count()
    placed = rows.withColumn("_place", F.pmod(F.xxhash64(*rows.columns), F.lit(max(total, 1))))
    for digit in _digits(rows, keys) or [F.lit(0)]:
        placed = _counting_sort(placed, digit, -(-total // BLOCKS) or 1)
    return placed.withColumn(out, F.col("_place") + 1).drop("_place")
