"""Audit of how the sources of a corpus differ in their words, language by language.

Each group, a language's share of one source, is compared with the other sources of its
language and with the language as a whole.  The distance between two word distributions
``p`` and ``q`` is the sum of ``(p - q)**2 / (p + q)`` over the language's kept terms: those
in at least ``min_docs`` of its documents.  The audit names each pair's distance and the
terms that a group uses most beyond its language.

Only fixed-width digests of terms are counted and shuffled.  Spellings are read again for the
kept digests alone, as the smallest and largest string of each.  If these two differ, several
terms share the digest, and it is counted anew by spelling.  Spellings are joined to the
counts at the end, for the reported terms.

All arithmetic is on whole numbers and exact.  Null text, language or source counts as
empty.  Repeated rows count each for itself.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import saved_table
from .terms import pieces, split_terms
from .words import prepare

#: Shares of a distribution are parts of this many.
PARTS = 1_000_000_000
#: Numbers of one comparison task: terms times sources.
CELLS = 1 << 17
#: Sources whose distances one task sums up.
TILE = 256
#: Up to so many kept digests (8 bytes each) are sent to all tasks when spellings are read.
MAX_BROADCAST_TERMS = 1_000_000


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term in each group, and the documents that hold it."""
    for piece in pieces(batches, "text"):
        rows, terms = split_terms(piece["text"])
        terms = terms.dictionary_encode()
        size = max(len(terms.dictionary), 1)
        group = _group_numbers(piece)
        in_text, n = np.unique(rows * size + terms.indices.to_numpy(), return_counts=True)
        in_group, inverse, docs = np.unique(group[in_text // size] * size + in_text % size, return_inverse=True, return_counts=True)
        _, first = np.unique(group, return_index=True)
        groups = piece.select(["lang", "source"]).take(first[in_group // size])
        yield from pa.table({"lang": groups["lang"], "source": groups["source"], "term": terms.dictionary.take(in_group % size).cast(pa.string()),
                             "n": np.bincount(inverse, n, len(in_group)).astype(np.int64), "docs": docs}).to_batches()


def _group_numbers(piece: pa.Table) -> np.ndarray:
    """A number from 0 for each row, the same for rows of one language and source."""
    lang, source = (piece[c].combine_chunks().dictionary_encode() for c in ("lang", "source"))
    return np.unique(lang.indices.to_numpy() * np.int64(len(piece)) + source.indices.to_numpy(), return_inverse=True)[1]


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        yield pa.record_batch({"term": split_terms(piece["text"])[1].unique().cast(pa.string())})


def _share(count: str, total: str) -> Column:
    """Smoothed share of a term that occurs ``count`` times among ``total``, with ``terms`` kept terms."""
    return F.expr(f"1 + ({PARTS}BD * ({count} + 2)) div ({total} + 2 * terms)")


def _distances(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Distances of the sources of one tile to all sources of a language, over the terms in ``rows``."""
    absent = np.array(rows["absent"][0].as_py(), np.int64)
    cells = rows["cells"].combine_chunks()
    p = np.tile(absent, (len(rows), 1))
    p[cells.value_parent_indices().to_numpy(), cells.flatten().field("number").to_numpy()] = cells.flatten().field("p").to_numpy()
    first = key[1].as_py() * TILE
    own = np.arange(first, min(first + TILE, len(absent)))
    value = np.array([((p[:, [a]] - p) ** 2 // (p[:, [a]] + p)).sum(axis=0) for a in own])
    return pa.table({"lang": pa.array([key[0].as_py()] * value.size, pa.string()), "a": np.repeat(own, len(absent)).astype(np.int32),
                     "b": np.tile(np.arange(len(absent), dtype=np.int32), len(own)), "value": value.ravel()})


def _kept_terms(docs: DataFrame, min_docs: int, digest: Callable[[str], Column]) -> tuple[DataFrame, DataFrame]:
    """``lang, digest, spelling, n, cells`` of each kept term, and ``digest, term`` to spell those without a spelling."""
    counted = docs.mapInArrow(_count, "lang string, source string, term string, n long, docs long").withColumn("digest", digest("term"))

    def kept(counts: DataFrame, spelling: Column) -> DataFrame:
        counts = counts.groupBy("lang", "source", "digest", spelling.alias("spelling")).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        return (counts.groupBy("lang", "digest", "spelling")
                .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("cells"))
                .filter(F.col("docs") >= min_docs).drop("docs"))

    terms = saved_table(kept(counted, F.lit(None).cast("string")))
    wanted = terms.select("digest").distinct()
    if terms.count() <= MAX_BROADCAST_TERMS:
        wanted = F.broadcast(wanted)
    names = saved_table(docs.select("text").mapInArrow(_spell, "term string").withColumn("digest", digest("term"))
                        .join(wanted, "digest", "left_semi").groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")))
    shared = names.filter("term < last").select("digest")
    if not shared.isEmpty():
        apart = kept(counted.join(shared, "digest", "left_semi"), F.col("term"))
        terms = saved_table(terms.join(shared, "digest", "left_anti").unionByName(apart))
    return terms, names.select("digest", "term")


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = 10,
                      top: int = 10, digest: Callable[[str], Column] = F.xxhash64) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each group.

    Part ``pair`` ranks all other sources of the language by distance, part ``term`` the
    ``top`` terms that add most to the distance from the whole language among those that the
    group uses more often.  ``digest`` maps the column of terms to longs.
    """
    prepare(docs.sparkSession)
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for c, name in ((text, "text"), (lang, "lang"), (source, "source"))))
    terms, names = _kept_terms(docs, min_docs, digest)
    used = terms.select("lang", F.explode("cells").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("size"))
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_size"))
    numbered = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = saved_table(docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(langs, "lang", "left")
                         .fillna(0, ["size", "terms", "lang_size"]).withColumn("number", numbered)
                         .withColumn("absent", F.when(F.col("terms") > 0, _share("0", "size"))))
    cells = saved_table(terms.select("lang", "digest", "spelling", F.col("n").alias("lang_n"), F.explode("cells").alias("c"))
                        .select("lang", "digest", "spelling", "lang_n", "c.*").join(groups, ["lang", "source"])
                        .select("lang", "source", "number", "digest", "spelling", _share("n", "size").alias("p"),
                                _share("lang_n", "lang_size").alias("q")))
    return _pairs(cells, groups).unionByName(_telling_terms(cells, names, top))


def _pairs(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """Distances between all sources of each language; blocks of terms are summed apart."""
    profiles = groups.groupBy("lang").agg(F.max("terms").alias("terms"), F.transform(
        F.sort_array(F.collect_list(F.struct("number", "absent"))), lambda s: s["absent"]).alias("absent"))
    by_term = cells.groupBy("lang", "digest", "spelling").agg(F.collect_list(F.struct("number", "p")).alias("cells"))
    block = F.expr(f"pmod(xxhash64(digest, spelling), 1 + terms * size(absent) div {CELLS})")
    summed = (by_term.join(profiles, "lang").select("lang", F.explode(F.expr(f"sequence(0, (size(absent) - 1) div {TILE})")).alias("tile"),
                                                    block.alias("block"), "absent", "cells")
              .groupBy("lang", "tile", "block").applyInArrow(_distances, "lang string, a int, b int, value long")
              .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    own, other = (groups.select("lang", F.col("source").alias(s), F.col("number").alias(n)) for s, n in (("source", "a"), ("item", "b")))
    pairs = own.join(other, "lang").filter("a != b").join(summed, ["lang", "a", "b"], "left")
    value = F.coalesce("value", F.lit(0))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(value.desc(), "item"))
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value"), rank.alias("rank"))


def _telling_terms(cells: DataFrame, names: DataFrame, top: int) -> DataFrame:
    """The terms that set each group apart; only those in reach of a rank get their spelling."""
    value = F.expr("(p - q) * (p - q) div (p + q)")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    best = cells.filter("p > q").withColumn("value", value).withColumn("rank", F.rank().over(by_value)).filter(F.col("rank") <= top)
    spelled = best.join(names, "digest").withColumn("item", F.coalesce("spelling", "term"))
    ranked = spelled.withColumn("rank", F.row_number().over(by_value.orderBy(F.desc("value"), "item"))).filter(F.col("rank") <= top)
    return ranked.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")
