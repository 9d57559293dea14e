"""Language identification by prediction by partial matching over bytes.

Each language has a tree of byte contexts up to ``ORDER`` bytes long.  A byte that was
seen after the longest known context costs its share of that context's count; another
byte costs an escape and is looked up one context shorter (escape method C), down to a
uniform byte.  The counts are frozen after fitting, so a text's code length under a
language is exact and does not depend on other texts.  The language with the shortest
code wins, and the score is its posterior probability under equal priors.

The trees come from Spark as n-gram counts over a bounded sample: at most about
``MAX_TEXTS`` texts per language, chosen by a hash of the text.  A null text or one
without a letter gives ``und`` with score 0.  With no labelled text at all every text
gives ``und``.  Texts are read lower-cased in A-Z.  Equal code lengths go to the
language first in order of its name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import prepare, slices, text_bytes, text_function

ORDER = 3
MAX_TEXTS = 2000
UNKNOWN = "und"
RESULT = pa.struct([("lang", pa.string()), ("score", pa.float64())])


def grams(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The last ``length`` bytes up to each byte as one number, and the row offsets.

    Bytes before the start of a text count as line feeds.
    """
    data, offsets = text_bytes(texts)
    data = (data + (((data - np.uint8(65)) < 26) * np.uint8(32))).astype(np.uint32)
    value = data.copy()
    heads = offsets[:-1][offsets[1:] > offsets[:-1]]
    for back in range(1, length):
        before = np.full(len(data), 10, np.uint32)
        before[back:] = data[:-back]
        for k in range(back):
            at = heads + k
            before[at[at < len(data)]] = 10
        value |= before << np.uint32(8 * back)
    return value, offsets


@dataclass
class Trees:
    """Code lengths in bits. ``keys[k]`` are the known k-byte contexts with a next byte and
    ``bits[k]`` their cost per language; ``contexts[k]`` and ``escapes[k]`` the cost of leaving a context."""

    languages: list[str]
    keys: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    def cost(self, value: np.ndarray, order: int) -> np.ndarray:
        """Bits that each language needs for the last byte of ``value`` after the ``order`` bytes before it."""
        if order < 0:
            return np.full((len(value), len(self.languages)), 8.0, np.float32)
        value = value & np.uint32((1 << 8 * (order + 1)) - 1)
        at, known = _find(self.keys[order], value)
        out = self.bits[order][at]
        if not known.all():
            rest = value[~known]
            near, held = _find(self.contexts[order], rest >> np.uint32(8))
            out[~known] = self.cost(rest, order - 1) + np.where(held[:, None], self.escapes[order][near], 0)
        return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def build(languages: list[str], gram: np.ndarray, counts: np.ndarray) -> Trees:
    """Trees from counts per (gram of ``ORDER`` + 1 bytes, language)."""
    trees = Trees(languages, [], [], [], [])
    for order in range(ORDER + 1):
        keys, inverse = np.unique(gram & np.uint32((1 << 8 * (order + 1)) - 1), return_inverse=True)
        seen = np.zeros((len(keys), len(languages)))
        np.add.at(seen, inverse, counts)
        contexts, of = np.unique(keys >> np.uint32(8), return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, of, seen)
        np.add.at(kinds, of, seen > 0)
        leave = np.where(total > 0, np.log2(np.maximum(total + kinds, 1) / np.maximum(kinds, 1)), 0)
        shorter = trees.cost(keys, order - 1)
        own = np.log2(np.maximum(total + kinds, 1)[of] / np.maximum(seen, 1))
        trees.keys.append(keys)
        trees.contexts.append(contexts)
        trees.escapes.append(leave.astype(np.float32))
        trees.bits.append(np.where(seen > 0, own, leave[of] + shorter).astype(np.float32))
    return trees


def fit(examples: DataFrame, text: str, language: str, max_texts: int = MAX_TEXTS) -> Trees:
    """Count the byte n-grams of a bounded sample of ``examples`` and build the trees."""
    prepare(examples.sparkSession)
    rows = examples.select(F.col(text).cast("string").alias("text"), F.col(language).cast("string").alias("lang"))
    rows = rows.filter("text is not null and lang is not null")
    share = rows.groupBy("lang").agg(F.least(F.lit(1.0), max_texts / F.count(F.lit(1))).alias("share")).collect()
    if not share:
        return Trees([], [], [], [], [])
    languages = sorted(r["lang"] for r in share)
    part = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    wanted = F.element_at(F.create_map(*(F.lit(x) for r in share for x in (r["lang"], r["share"]))), F.col("lang"))

    def count(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables:
            for name in batch["lang"].unique().to_pylist():
                for texts in slices(batch["text"].filter(pc.equal(batch["lang"], name)), 1 << 22):
                    gram, n = np.unique(grams(texts, ORDER + 1)[0], return_counts=True)
                    yield pa.record_batch({"lang": pa.array([name] * len(gram), pa.string()),
                                           "gram": pa.array(gram.astype(np.int64)), "n": pa.array(n, pa.int64())})

    counted = (rows.filter(part < wanted).mapInArrow(count, "lang: string, gram: bigint, n: bigint")
               .groupBy("gram", "lang").agg(F.sum("n").alias("n")).toArrow())
    if not counted.num_rows:
        return Trees([], [], [], [], [])
    gram, inverse = np.unique(counted["gram"].to_numpy().astype(np.uint32), return_inverse=True)
    counts = np.zeros((len(gram), len(languages)))
    counts[inverse, np.searchsorted(languages, counted["lang"].to_pylist())] = counted["n"].to_numpy()
    return build(languages, gram, counts)


def code_lengths(texts: pa.Array, trees: Trees) -> np.ndarray:
    """Bits of each text under each language."""
    value, offsets = grams(texts, ORDER + 1)
    total = np.zeros((len(value) + 1, len(trees.languages)))
    np.cumsum(trees.cost(value, ORDER), axis=0, dtype=np.float64, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def identify(docs: DataFrame, trees: Trees, text: str = "text", out: str = "language") -> DataFrame:
    """Add struct ``out`` with ``lang`` and ``score``; a column of that name is replaced."""
    prepare(docs.sparkSession)
    content = F.col(text).cast("string")
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not trees.languages:
        return docs.withColumn(out, unknown)

    def judge(texts: pa.Array) -> pa.Array:
        bits = code_lengths(texts, trees)
        best = bits.argmin(1)
        odds = np.exp2(np.clip(bits.min(1, keepdims=True) - bits, -1000, 0))
        return pa.StructArray.from_arrays([pa.array(np.array(trees.languages, object)[best], pa.string()),
                                           pa.array(1 / odds.sum(1))], ["lang", "score"])

    found = text_function(judge, RESULT)(content)
    return docs.withColumn(out, F.when(content.rlike(r"\p{L}"), found).otherwise(unknown))
