"""Row numbering and batch assignment that scale past one task.

Spark rows have no order, so every batch takes an explicit, unique ordering.
A window ``row_number()`` without (or with a coarse) partition key runs the
whole list through one task.  :func:`number_rows` instead range-partitions on
``(group keys, order keys)``, the only shuffle of the rows, takes each row's place in
its sorted partition, and adds the count of rows of the same group held by earlier
partitions.  The per partition counts table has at most one row per (partition, group) pair.

The sorted frame is checkpointed to the session's checkpoint folder before its
partition counts are taken: partition ids come from the range shuffle, so both
uses must read the very same partitions rather than two recomputations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_rows(df: DataFrame, order_by: Sequence[ColumnOrName],
                partition_by: Sequence[str] = (), rn_col: str = "rn",
                size_col: str | None = "_group_rows", num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based position ``rn_col`` within each group in ``order_by`` order.

    ``order_by`` must be unique within a group (add a tie-breaker such as a row id).
    ``size_col`` (when given) receives the group's row count.
    """
    groups = list(partition_by)
    order = [_c(c) for c in order_by]
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*[F.col(g) for g in groups], *order]
    # On sorted partitions the id is the partition's number followed by 33 bits for the row's place.
    local = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    checkpoint_dir(df.sparkSession)
    held = local.persist(StorageLevel.MEMORY_AND_DISK)
    local = held.checkpoint(eager=True).withColumn("_pid", F.shiftright("_at", 33))
    held.unpersist()
    counts = local.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_part_rows"), F.min("_at").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = counts.select(
        F.col("_pid").alias("_o_pid"), *[F.col(g).alias(f"_o_{g}") for g in groups],
        (F.coalesce(F.sum("_part_rows").over(before), F.lit(0)) + 1 - F.col("_first")).alias("_offset"),
        F.sum("_part_rows").over(whole).alias("_total"))
    cond = [F.col("_pid") == F.col("_o_pid")] + [F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in groups]
    joined = local.join(offsets, on=cond, how="inner")
    out = joined.drop("_o_pid", *[f"_o_{g}" for g in groups])
    out = out.withColumn(rn_col, (F.col("_offset") + F.col("_at")).cast("bigint"))
    if size_col:
        out = out.withColumn(size_col, F.col("_total").cast("bigint"))
    return out.drop("_pid", "_at", "_offset", "_total")


def _parts(df: DataFrame, size: Column, rn_col: str, n_col: str) -> DataFrame:
    part = (F.floor((F.col(rn_col) - 1) / size) + 1).cast("int")
    out = df.withColumn("_size", size).withColumn("part", part)
    rows = F.least(F.col("_size"), F.col(n_col) - (F.col("part") - 1) * F.col("_size"))
    return out.withColumn("part_rows", rows.cast("bigint")).drop("_size")


def split_by_size(df: DataFrame, size: int, order_by: Sequence[ColumnOrName],
                  partition_by: Sequence[str] = (), rn_col: str = "rn") -> DataFrame:
    """Full batches of ``size`` rows first, then the remainder (1,001 rows: 500, 500, 1)."""
    if size < 1:
        raise ValueError("size must be positive")
    numbered = number_rows(df, order_by, partition_by, rn_col, "_group_rows")
    return _parts(numbered, F.lit(size), rn_col, "_group_rows").drop("_group_rows")


def split_into_parts(df: DataFrame, k: int, order_by: Sequence[ColumnOrName],
                     partition_by: Sequence[str] = (), rn_col: str = "rn") -> DataFrame:
    """Parts of ``ceil(N / k)`` rows; empty parts are omitted (10 rows in 4: 3, 3, 3, 1)."""
    if k < 1:
        raise ValueError("k must be positive")
    numbered = number_rows(df, order_by, partition_by, rn_col, "_group_rows")
    size = F.ceil(F.col("_group_rows") / F.lit(k))
    return _parts(numbered, size, rn_col, "_group_rows").drop("_group_rows")


def split_by_target(df: DataFrame, target: int, order_by: Sequence[ColumnOrName],
                    partition_by: Sequence[str] = (), rn_col: str = "rn") -> DataFrame:
    """``max(1, N div target)`` parts of ``ceil(N / k)`` rows; parts may exceed the target."""
    if target < 1:
        raise ValueError("target must be positive")
    numbered = number_rows(df, order_by, partition_by, rn_col, "_group_rows")
    k = F.greatest(F.lit(1), F.floor(F.col("_group_rows") / F.lit(target)))
    size = F.ceil(F.col("_group_rows") / k)
    return _parts(numbered, size, rn_col, "_group_rows").drop("_group_rows")


def keep_large_groups(df: DataFrame, keys: Sequence[str], min_rows: int,
                      strict: bool = False) -> DataFrame:
    """Rows of groups with at least ``min_rows`` rows (more than, when ``strict``)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    big = counts.filter(F.col("_n") > min_rows if strict else F.col("_n") >= min_rows)
    return df.join(big.select(*keys), on=[df[k].eqNullSafe(big[k]) for k in keys], how="left_semi")


def group_sizes(df: DataFrame, keys: Sequence[str], size_col: str = "n") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(size_col))
