"""Resampling of a corpus towards the distribution of a target corpus.

A text's features are its runs of one to three words, hashed into ``BUCKETS``
buckets.  A bucket's gain is the log ratio of its share of all target features to
its share of all corpus features; a text's weight is the sum of the gains of its
features.  Gains are an array that every task holds, so scoring is a lookup per feature.
Gumbel noise from a hash of the id turns the weights into a weighted draw without
replacement: the documents with the highest scores are drawn.  Their ranks come
from a distributed radix sort, see :mod:`.radix`.

Weights, gains and noise are whole thousandths.  A null text has no features and
weight 0.  A null id draws like the empty id and, on ties, before all other ids.
Repeated rows count each for itself.  Empty tables give empty results.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import saved_table
from .radix import ranks
from .terms import PIECE_BYTES, pieces, split_terms
from .words import prepare, text_function

BUCKETS = 10_000
WEIGHED = pa.struct([("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])


def _shift_tables(count: int) -> np.ndarray:
    """Tables that give a CRC-32 after 1, 2, 4 ... further zero bytes, by its four bytes."""
    ahead = np.array([zlib.crc32(bytes(1), 1 << bit) ^ zlib.crc32(bytes(1)) for bit in range(32)], np.uint32)
    tables = np.zeros((count, 4, 256), np.uint32)
    for table in tables:
        for bit in range(32):
            table[bit // 8][(np.arange(256) >> bit % 8) & 1 == 1] ^= ahead[bit]
        ahead = _look_up(table, ahead)
    return tables


def _look_up(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][(crc >> 8) & 255] ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24]


_SHIFT = _shift_tables(31)
_SPACE = np.uint32(zlib.crc32(b" "))


def _joined(first: np.ndarray, second: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRC-32 of each first text, a space and the second text of ``size`` bytes, from the CRCs of both."""
    crc = _look_up(_SHIFT[0], first) ^ _SPACE
    for bit in range(int(size.max(initial=0)).bit_length()):
        on = np.flatnonzero((size >> bit) & 1)
        crc[on] = _look_up(_SHIFT[bit], crc[on])
    return crc ^ second


def features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of all words, and rows and buckets of all features of the texts."""
    rows, words = split_terms(texts, digits=True)
    words = words.dictionary_encode()
    spelled, code = words.dictionary.cast(pa.large_binary()), words.indices.to_numpy()
    one = np.array([zlib.crc32(w) for w in spelled.to_pylist()], np.uint32)[code]
    size = pc.binary_length(spelled).to_numpy()[code]
    two = _joined(one[:-1], one[1:], size[1:])
    three = _joined(two[:-1], one[2:], size[2:])
    own = [np.ones(len(rows), bool), rows[:-1] == rows[1:], rows[:-2] == rows[2:]]
    crc = np.concatenate([c[keep] for c, keep in zip((one, two, three), own, strict=True)])
    return rows, np.concatenate([rows[:len(keep)][keep] for keep in own]), crc % np.uint32(buckets)


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """Features per bucket of all texts."""
    prepare(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for piece in pieces(batches, "text"):
            total += np.bincount(features(piece["text"], buckets)[2], minlength=buckets)
        yield pa.record_batch({"bucket": np.arange(buckets), "n": total})

    counted = texts.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, for each bucket."""
    s, t, more = corpus.astype(float), target.astype(float), float(len(corpus))
    return np.floor(1000 * np.log((t + 1) * (s.sum() + more) / ((s + 1) * (t.sum() + more)))).astype(np.int64)


def weigh(text: str, gains: np.ndarray) -> Column:
    """``n_words``, ``n_features`` and ``weight`` of a text column."""

    def work(texts: pa.Array) -> pa.Array:
        words, rows, bucket = features(texts, len(gains))
        by_row = np.argsort(rows, kind="stable")
        total = np.concatenate([[0], np.cumsum(gains[bucket[by_row]])])
        bounds = np.searchsorted(rows[by_row], np.arange(len(texts) + 1))
        return pa.StructArray.from_arrays(
            [pa.array(np.bincount(words, minlength=len(texts)).astype(np.int64)), pa.array(np.diff(bounds)), pa.array(np.diff(total[bounds]))],
            ["n_words", "n_features", "weight"])

    return text_function(work, WEIGHED, PIECE_BYTES)(F.col(text).cast("string"))


def noise(key: str, seed: int) -> Column:
    """Thousandths of a standard Gumbel draw that depends on the seed and the id only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 5,
             min_words: int = 20, seed: int = 42, buckets: int = BUCKETS) -> DataFrame:
    """``key, n_features, weight, score, rank`` of every document; ``rank`` is null unless it is drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn.  ``key`` is
    a whole number; equal scores rank by it.
    """
    prepare(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, text, buckets), bucket_counts(target, text, buckets))
    scored = saved_table(docs.select(F.col(key).cast("long").alias("_id"), weigh(text, gains).alias("w")).select(
        "_id", "w.*", (F.col("w.weight") + noise("_id", seed)).alias("score")))
    enough = F.col("n_words") >= min_words
    ranked = ranks(scored.filter(enough), [-F.col("score"), F.coalesce(F.shiftright("_id", 32), F.lit(-1 << 31)),
                                           F.coalesce(F.col("_id").bitwiseAND(F.lit((1 << 32) - 1)), F.lit(-1))])
    drawn = scored.filter(enough).count() * percent // 100
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.filter(~enough), allowMissingColumns=True).select(
        F.col("_id").alias(key), "n_features", "weight", "score", "rank")
