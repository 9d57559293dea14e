"""Near-duplicate documents: an exact Jaccard join on sets of word n-grams.

Two texts link when their sets of ``WIDTH``-word shingles have a Jaccard
similarity of at least ``PERCENT`` / 100, and documents joined by links form a
component.

Texts with equal sets share one representative.  MinHash bands deal the
representatives out into blocks: all documents that share a band key are in one block,
whatever else they share it with.  A pair at the threshold shares none with a probability
of about 5e-9, and a closer pair far more rarely.  Inside a block, a signature tree joins exactly.  Its
nodes hold the combined token bitmap and the range of set sizes of the documents
below; two nodes are compared from the root down and dropped when no document of one
can overlap enough with one of the other.  Pairs of documents that remain are
compared set by set, except when both are already in one component.

A large block is cut into tiles that meet pairwise, so neither many copies of a text
nor a passage that many texts share fills a single task.  A text with fewer words
than ``WIDTH`` has its whole sequence as its only shingle.  Texts that are null or
without words link with nothing.  Rows that repeat an id belong to one document with
the component of any of its texts.  Other columns are left out of the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import saved_table
from .words import Words, distinct_in_rows, mix, prepare, segment_sums, slices, text_function

WIDTH = 5
PERCENT = 80
BANDS = 48
BAND_ROWS = 5
TILE_SHINGLES = 1 << 19
FANOUT = 8
STEP = 4096
SKETCH = pa.struct([("n_shingles", pa.int64()), ("print_a", pa.int64()), ("print_b", pa.int64()),
                    ("bands", pa.list_(pa.int64()))])


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, text by text, and the bounds of each text's set."""
    shingles, bounds = Words(texts, fold=True).shingles(width)
    row, values, _ = distinct_in_rows(shingles, np.repeat(np.arange(len(texts)), np.diff(bounds)))
    return values, np.searchsorted(row, np.arange(len(texts) + 1))


def sketch(texts: pa.Array, width: int) -> pa.Array:
    """Set size, set fingerprint and MinHash band keys of each text."""
    values, bounds = shingle_sets(texts, width)
    n = np.diff(bounds)
    prints = [segment_sums(mix(values, salt).view(np.int64), bounds) for salt in (1, 2)]
    filled = np.flatnonzero(n)
    heads = bounds[filled]
    keys = np.zeros((len(filled), BANDS), np.uint64)
    if len(filled):
        for band in range(BANDS):
            for row in range(BAND_ROWS):
                salt = mix(np.array([band * BAND_ROWS + row], np.uint64), 3) | np.uint64(1)
                keys[:, band] = mix(keys[:, band] + np.minimum.reduceat(values * salt, heads), band)
    offsets = np.concatenate([[0], np.cumsum(np.where(n > 0, BANDS, 0))]).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(n), *map(pa.array, prints), pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1).view(np.int64)))],
        SKETCH.names)


class _Level:
    """Nodes of one level of a signature tree, each over a run of the level below."""

    def __init__(self, bits: np.ndarray, low: np.ndarray, high: np.ndarray, hidden: np.ndarray):
        self.bits, self.low, self.high = bits, low, high
        self.hidden = hidden  # most tokens of one document that share a bit with another of its tokens

    def above(self) -> _Level:
        heads = np.arange(0, len(self.low), FANOUT)
        return _Level(np.bitwise_or.reduceat(self.bits, heads), np.minimum.reduceat(self.low, heads),
                      np.maximum.reduceat(self.high, heads), np.maximum.reduceat(self.hidden, heads))

    def may_link(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """True where some document below ``a`` may link with one below ``b``."""
        out = np.zeros(len(a), bool)
        sized = np.flatnonzero((100 * self.high[a] >= percent * self.low[b]) & (100 * self.high[b] >= percent * self.low[a]))
        step = max(1, (1 << 19) // self.bits.shape[1])
        for k in range(0, len(sized), step):
            at = sized[k:k + step]
            x, y = a[at], b[at]
            common = np.bitwise_count(self.bits[x] & self.bits[y]).sum(1, dtype=np.int64)
            most = common + np.minimum(self.hidden[x], self.hidden[y])
            out[at] = (100 + percent) * most >= percent * (self.low[x] + self.low[y])
        return out


    def children(self, a: np.ndarray, b: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of this level's nodes below pairs of the level above that may still link."""
        k = np.arange(FANOUT)
        a, b = (np.broadcast_to(x, (len(a), FANOUT, FANOUT)).ravel() for x in
                ((a[:, None] * FANOUT + k)[:, :, None], (b[:, None] * FANOUT + k)[:, None, :]))
        own = (a <= b) & (b < len(self.low))
        a, b = a[own], b[own]
        keep = self.may_link(a, b, percent)
        return a[keep], b[keep]


def _tree(values: np.ndarray, bounds: np.ndarray) -> list[_Level]:
    n = np.diff(bounds)
    width = 1 << int(np.clip(np.ceil(np.log2(4 * np.quantile(n, 0.9))), 8, 15))
    bits = np.zeros((len(n), width // 8), np.uint8)
    place = (values & np.uint64(width - 1)).astype(np.int64)
    np.bitwise_or.at(bits, (np.repeat(np.arange(len(n)), n), place >> 3), (1 << (place & 7)).astype(np.uint8))
    bits = bits.view(np.uint64)
    levels = [_Level(bits, n, n, n - np.bitwise_count(bits).sum(1, dtype=np.int64))]
    while len(levels[-1].low) > FANOUT:
        levels.append(levels[-1].above())
    return levels


def link_sets(values: np.ndarray, bounds: np.ndarray, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links between sets that join each component of similar sets; none within a component twice."""
    levels, parent = _tree(values, bounds), np.arange(len(bounds) - 1)
    top = np.arange(len(levels[-1].low))
    a, b = (x.ravel() for x in np.meshgrid(top, top, indexing="ij"))
    keep = (a <= b) & levels[-1].may_link(a, b, percent)
    a, b = a[keep], b[keep]
    for level in levels[-2::-1]:
        met = [level.children(a[k:k + STEP], b[k:k + STEP], percent) for k in range(0, len(a), STEP)]
        a, b = (np.concatenate([m[side] for m in met] or [top[:0]]) for side in (0, 1))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = []
    for x, y in zip(a[a < b].tolist(), b[a < b].tolist(), strict=True):
        p, q = root(x), root(y)
        if p == q:
            continue
        one, two = values[bounds[x]:bounds[x + 1]], values[bounds[y]:bounds[y + 1]]
        common = len(one) + len(two) - len(np.union1d(one, two))
        if 100 * common >= percent * (len(one) + len(two) - common):
            parent[max(p, q)] = min(p, q)
            links.append((x, y))
    return links


def _blocks(classes: DataFrame) -> DataFrame:
    """``id, block`` for representatives that share a band key with another one."""
    keys = classes.select("id", F.explode("bands").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    edges = keys.join(hubs, "key").filter("id > hub").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    return connected_components(edges).select(F.col("node").alias("id"), F.col("component").alias("block"))


def _tiles(blocks: DataFrame, classes: DataFrame) -> DataFrame:
    """``id, tile``: small blocks share tiles, and parts of a large block meet in pairs."""
    sized = blocks.join(classes.select("id", "n_shingles"), "id")
    weight = sized.groupBy("block").agg(F.sum("n_shingles").alias("weight"))
    shared = 1 + (weight.agg(F.sum("weight")).first()[0] or 0) // TILE_SHINGLES
    parts = F.ceil(F.col("weight") / TILE_SHINGLES)
    own, other = F.pmod(F.xxhash64("id"), F.col("parts")), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    cut = sized.join(weight, "block").withColumn("parts", parts)
    small = cut.filter("parts = 1").select("id", "block", F.struct(
        F.lit(-1).cast("long").alias("block"), F.pmod(F.xxhash64("block"), F.lit(shared)).alias("i"),
        F.lit(0).cast("long").alias("j")).alias("tile"))
    large = cut.filter("parts > 1").withColumn("own", own).withColumn("other", other).select(
        "id", "block", F.struct("block", F.least("own", "other").cast("long").alias("i"),
                                F.greatest("own", "other").cast("long").alias("j")).alias("tile"))
    return small.unionByName(large)


def near_duplicates(docs: DataFrame, key: str, text: str = "text", width: int = WIDTH,
                    percent: int = PERCENT) -> DataFrame:
    """``<key>, n_shingles, component_id`` for each row; the component is its smallest key."""
    prepare(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    sketches = saved_table(rows.select("id", text_function(lambda t: sketch(t, width), SKETCH)("text").alias("s"))
                           .select("id", "s.*"))
    same = ["n_shingles", "print_a", "print_b"]
    classes = saved_table(sketches.filter("n_shingles > 0 and id is not null").groupBy(*same)
                          .agg(F.min(F.struct("id", "bands")).alias("first")).select(*same, "first.*"))
    tiles = _tiles(_blocks(classes), classes)

    def join_tile(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("id", "ascending")])
        ids = table["id"].to_numpy()
        values, sizes = [], [np.zeros(1, np.int64)]
        for texts in slices(table["text"].combine_chunks()):
            found, bounds = shingle_sets(texts, width)
            values.append(found)
            sizes.append(np.diff(bounds))
        links = link_sets(np.concatenate(values), np.cumsum(np.concatenate(sizes)), percent)
        return pa.table({"a": pa.array([ids[x] for x, _ in links], pa.int64()),
                         "b": pa.array([ids[y] for _, y in links], pa.int64())})

    links = (rows.join(tiles, "id").groupBy("tile").applyInArrow(join_tile, "a: bigint, b: bigint"))
    joined = classes.select(*same, F.col("id").alias("node")).join(connected_components(links), "node", "left")
    joined = joined.select(*same, F.coalesce("component", "node").alias("component_id"))
    return (sketches.drop("bands").join(joined, same, "left")
            .select(F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))
