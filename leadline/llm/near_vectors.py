"""Groups of near-equal embeddings by cosine, compared tile by tile.

Vectors are turned onto the principal axes of a bounded sample, largest first.  A pair
of tiles first adds up only the leading axes; the rest of a product is at most the
product of the two remaining lengths, so a pair that cannot reach the threshold any more
is dropped there.  Only pairs that can are computed in full, in double precision.  The axes
affect the cost, never the result.

Tiles follow the first axis, and tiles farther apart on it than similar vectors can be do
not meet.  Equal vectors share one representative.  Many similar vectors are spread
over several tiles, and a pair of tiles returns counts and a spanning forest of its links, not
the links themselves, so its output is no larger than its input.

Vectors that are null, zero or empty or that hold a null or non-finite component link with
nothing.  Vectors of different lengths don't link; each length is compared with itself.  Rows that repeat an id are separate
vectors of one document: they count for each other and share the component of any.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import saved_table
from .words import prepare

THRESHOLD = 0.95
TILE = 4096
ROWS = 512
LEADING = 16
SAMPLE = 20_000
LINKS = "a: bigint, b: bigint, links: bigint"
SLACK = 1e-4  # room for single-precision rounding in the first pass


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """Axes of unit vectors as columns, by the share of their length that they hold."""
    _, axes = np.linalg.eigh(sample.T @ sample)
    return np.ascontiguousarray(axes[:, ::-1])


def links_between(a: np.ndarray, b: np.ndarray, threshold: float):
    """Yield (rows, columns) of the pairs of turned unit vectors with a cosine of ``threshold`` or more."""
    head_a, head_b = a[:, :LEADING].astype(np.float32), b[:, :LEADING].astype(np.float32)
    rest_a, rest_b = (np.sqrt((x[:, LEADING:] ** 2).sum(1)).astype(np.float32) for x in (a, b))
    for at in range(0, len(a), ROWS):
        most = head_a[at:at + ROWS] @ head_b.T
        most += np.outer(rest_a[at:at + ROWS], rest_b)
        rows, columns = np.nonzero(most >= threshold - SLACK)
        if 8 * len(rows) > most.size:
            rows, columns = np.nonzero(a[at:at + ROWS] @ b.T >= threshold)
        else:
            cosine = np.einsum("ij,ij->i", a[at + rows], b[columns]) if len(rows) else np.zeros(0)
            rows, columns = rows[cosine >= threshold], columns[cosine >= threshold]
        yield at + rows, columns


def join_tiles(a: np.ndarray, b: np.ndarray | None, weights: np.ndarray, threshold: float) -> tuple[np.ndarray, list]:
    """Weighted links of each vector of ``a`` and then ``b``, and links that join each component.

    Without ``b`` the vectors of ``a`` meet each other.
    """
    shift = 0 if b is None else len(a)
    counts, labels, forest = np.zeros(len(weights)), np.arange(len(weights)), []
    for rows, columns in links_between(a, a if b is None else b, threshold):
        columns = columns + shift
        other = rows != columns
        rows, columns = rows[other], columns[other]
        np.add.at(counts, rows, weights[columns])
        if b is not None:
            np.add.at(counts, columns, weights[rows])
        for part in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(rows)) + 1):
            if len(part):
                row, near = rows[part[0]], columns[part]
                found, first = np.unique(labels[near], return_index=True)
                new = found != labels[row]
                if new.any():
                    forest += [(row, c) for c in near[first[new]]]
                    labels[np.isin(labels, found[new])] = labels[row]
    return counts, forest


def near_vectors(vectors: DataFrame, key: str, vector: str, threshold: float = THRESHOLD) -> DataFrame:
    """``<key>, n_links, component_id`` for each row: vectors linked to it, and the smallest id it reaches."""
    prepare(vectors.sparkSession)
    value = F.col("vector")
    usable = (F.size(value) > 0) & ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(
        value, lambda x: x != 0)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.select("id", F.when(F.coalesce(usable, F.lit(False)), value).alias("vector")).select(
        "id", "vector", F.xxhash64("vector").alias("print_a"), F.xxhash64(F.lit(1), "vector").alias("print_b"))
    same = ["print_a", "print_b"]
    classes = saved_table(rows.filter("vector is not null and id is not null").groupBy(*same)
                          .agg(F.min(F.struct("id", "vector")).alias("first"), F.count(F.lit(1)).alias("copies"))
                          .select(*same, "copies", "first.*"))
    lengths = classes.groupBy(F.size("vector").alias("length")).count().filter("count > 1").select("length").collect()
    found = [_compare(classes.filter(F.size("vector") == r["length"]), threshold) for r in lengths]
    links = saved_table(reduce(DataFrame.unionAll, found, vectors.sparkSession.createDataFrame([], LINKS)))
    counts = links.filter("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(links.filter("b is not null").select("a", "b"))
    told = (classes.select(*same, "copies", F.col("id").alias("node")).join(counts, "node", "left").join(groups, "node", "left")
            .select(*same, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                    F.coalesce("component", "node").alias("component_id")))
    return rows.drop("vector").join(told, same, "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def _compare(classes: DataFrame, threshold: float) -> DataFrame:
    """Links of vectors of one length.  Rows with ``b`` are links; the others hold a number of links of ``a``."""
    total = classes.count()
    units = np.array([r[0] for r in classes.orderBy("print_a").limit(SAMPLE).select("vector").collect()])
    length = units.shape[1]
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    axes = principal_axes(units)
    # Cells of equal share on the first axis; a cell with many more vectors than its share has several tiles.
    edges = np.unique(np.quantile(units @ axes[:, 0], np.linspace(0, 1, -(-total // TILE) + 1)[1:-1]))
    dot = F.aggregate(F.zip_with("vector", F.array(*(F.lit(float(x)) for x in axes[:, 0])), lambda x, y: x * y), F.lit(0.0),
                      lambda s, x: s + x)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    cells = F.array(*(F.lit(float(e)) for e in edges)) if len(edges) else F.array().cast("array<double>")
    placed = (classes.withColumn("first", dot / norm)
              .withColumn("cell", F.size(F.filter(cells, lambda e: e <= F.col("first")))))
    spread = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.min("first").alias("low"),
                                        F.max("first").alias("high")).toPandas().sort_values("cell")
    parts = -(-spread["n"].to_numpy() // TILE)
    start, reach = np.cumsum(parts) - parts, np.sqrt(max(2 - 2 * threshold, 0)) + 1e-9
    low, high = spread["low"].to_numpy(), spread["high"].to_numpy()
    nearest, farthest = np.searchsorted(high, low - reach), np.searchsorted(low, high + reach, "right") - 1
    plan = classes.sparkSession.createDataFrame(
        [tuple(map(int, x)) for x in zip(spread["cell"], parts, start, start[nearest], start[farthest] + parts[farthest] - 1, strict=True)],
        "cell: int, parts: int, start: int, near: int, far: int")
    dealt = (placed.join(plan, "cell").withColumn("tile", (F.col("start") + F.pmod(F.xxhash64("id"), F.col("parts"))).cast("int"))
             .withColumn("other", F.explode(F.sequence("near", "far")))
             .select("id", "copies", "vector", "tile", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j")))

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by([("tile", "ascending"), ("id", "ascending")])
        ids, weights, tile = (table[c].to_numpy() for c in ("id", "copies", "tile"))
        x = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), length)
        x = x / np.linalg.norm(x, axis=1, keepdims=True) @ axes
        cut = int((tile == tile[0]).sum())
        alone = table["i"][0] == table["j"][0]
        counts, forest = (np.zeros(len(ids)), []) if cut == len(ids) and not alone else join_tiles(
            x[:cut], None if alone else x[cut:], weights, threshold)
        held = np.flatnonzero(counts)
        return pa.table({"a": pa.array([*ids[held], *(ids[p] for p, _ in forest)], pa.int64()),
                         "b": pa.array([None] * len(held) + [ids[q] for _, q in forest], pa.int64()),
                         "links": pa.array([*counts[held].astype(np.int64), *([0] * len(forest))], pa.int64())})

    return dealt.groupBy("i", "j").applyInArrow(join, LINKS)
