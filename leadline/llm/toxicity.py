"""Toxicity scores from the nearest labelled examples.

A text's neighbours are the labelled examples with the highest TF-IDF cosine.
They come from an inverted index in blocks: each block of examples keeps, per
term, the largest weight it holds, so the sum of those maxima bounds every
cosine inside.  Blocks are opened from the highest bound down, and the search
stops when no unopened block can change the result; the neighbours are exact.
Votes weighted by similarity give the score, and the neighbours are returned as
evidence.

Terms are lower-case words, without punctuation at their ends, that the examples tie
to one of the labels: their chi-square is at least ``MIN_CHI2``, however many examples
there are, so more examples bring in rarer terms.  The cosine covers these terms alone.
A text without any of them resembles no example; its score is the share of toxic
examples among those without a term either.

Fitting reads at most ``MAX_EXAMPLES`` labelled rows, chosen by a hash of their
id; examples with a null label are left out and a null text counts as empty.
Without any example every score is 0.  Equally similar examples rank by id.
Repeated rows get equal scores.  Other columns pass through; ``out`` names the
added struct and replaces a column of that name.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import Words, distinct_in_rows, prepare, text_function

MAX_EXAMPLES = 16_000
MIN_CHI2 = 25.0
NEIGHBOURS = 15
BLOCK = 64
PRIOR = 0.2
TERMS = pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int32())]))
EVIDENCE = pa.list_(pa.struct([("example_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())]))
RESULT = pa.struct([("score", pa.float64()), ("predicted", pa.int32()), ("evidence", EVIDENCE)])


def bare_words(w: Words) -> np.ndarray:
    """A hash of each word without the punctuation at its ends; a word of punctuation only stays whole."""
    data = w.data
    lower = data | np.uint8(32)
    letter = (data >= 128) | ((lower >= 97) & (lower <= 122)) | ((data >= 48) & (data <= 57))
    # Two-byte signs such as « and ¿, and three-byte ones such as quotes, dashes and the ellipsis.
    two = np.flatnonzero(data[:-1] == 0xC2)
    three = np.flatnonzero((data[:-2] == 0xE2) & ((data[1:-1] | 1) == 0x81))
    letter[np.concatenate([two, two + 1, three, three + 1, three + 2])] = False
    at = np.flatnonzero(letter)
    first, stop = np.searchsorted(at, w.starts), np.searchsorted(at, w.ends)
    held = stop > first
    starts, ends = w.starts.copy(), w.ends.copy()
    starts[held], ends[held] = at[first[held]], at[stop[held] - 1] + 1
    return w.span_hashes(starts, ends)


def word_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, word, count) for each distinct word of each text, in order of text."""
    w = Words(texts, fold=True)
    row, word, n = distinct_in_rows(bare_words(w), w.row_of)
    return row, word.view(np.int64), n


def _terms(texts: pa.Array, known: np.ndarray | None = None) -> pa.Array:
    """Distinct words of each text with their counts; with ``known``, sorted hashes, only those."""
    row, word, n = word_counts(texts)
    if known is not None:
        held = np.isin(word, known)
        row, word, n = row[held], word[held], n[held]
    offsets = pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(word), pa.array(n)], ["word", "n"]))


@dataclass
class Index:
    """Blocks of example vectors with per-term maxima, and what unmatched texts score."""

    words: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    block_max: np.ndarray
    blocks: list[tuple[np.ndarray, np.ndarray]]
    floor: float

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the ``k`` nearest examples; those with cosine 0 don't count."""
        bound = query @ self.block_max
        place, score = np.zeros(0, np.int64), np.zeros(0)
        for b in np.argsort(-bound, kind="stable"):
            if bound[b] <= 0 or (len(score) == k and bound[b] < score[-1] - 1e-9):
                break
            terms, weights = self.blocks[b]
            found = query[terms] @ weights
            if len(score) == k and found.max() < score[-1] - 1e-9:
                continue
            place = np.concatenate([place, np.arange(len(found)) + b * BLOCK])
            score = np.concatenate([score, found])
            best = np.lexsort((self.ids[place], -score.round(9)))[:k]
            place, score = place[best], score[best]
        return place[score > 0], score[score > 0]


def _weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return (1 + np.log(counts)) * idf


def fit(examples: DataFrame, key: str, text: str, label: Column | str, max_examples: int = MAX_EXAMPLES) -> Index:
    """Choose the examples and their terms with Spark and index them."""
    prepare(examples.sparkSession)
    rows = examples.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"),
                           (F.col(label) if isinstance(label, str) else label).cast("int").alias("toxic"))
    rows = rows.filter("id is not null and toxic is not null")
    chosen = (rows.select("id", "toxic").distinct().orderBy(F.xxhash64("id"), "id", "toxic").limit(max_examples))
    held = chosen.count()
    toxic = chosen.agg(F.sum("toxic")).first()[0] or 0
    rows = rows.join(F.broadcast(chosen), ["id", "toxic"], "left_semi").dropDuplicates(["id", "toxic"])
    terms = rows.select("toxic", F.explode(text_function(_terms, TERMS)("text")).alias("t")).select("toxic", "t.word")
    a, df = F.sum("toxic").cast("double"), F.count(F.lit(1)).cast("double")
    gap = F.col("a") * held - F.col("df") * toxic
    spread = F.col("df") * (held - F.col("df")) * float(toxic) * float(held - toxic)
    vocabulary = (terms.groupBy("word").agg(a.alias("a"), df.alias("df")).filter("df >= 2")
                  .filter(F.when(spread > 0, held * gap * gap / spread) >= MIN_CHI2)
                  .select("word", "df").toPandas().sort_values("word"))
    words, idf = vocabulary["word"].to_numpy(np.int64), np.log1p(held / vocabulary["df"].to_numpy(float))
    known = text_function(lambda texts: _terms(texts, words), TERMS)("text").alias("terms")
    found = rows.select("id", "toxic", known).filter(F.size("terms") > 0).toArrow()
    terms = found["terms"].combine_chunks()
    matched = found.select(["id", "toxic"]).take(terms.value_parent_indices()).to_pandas()
    matched["word"], matched["n"] = (terms.flatten().field(c).to_numpy() for c in ("word", "n"))
    return _build(words, idf, matched, held, toxic)


def _build(words, idf, matched, held: int, toxic: int) -> Index:
    matched["term"] = np.searchsorted(words, matched["word"])
    matched["weight"] = _weigh(matched["n"].to_numpy(float), idf[matched["term"]])
    heads = matched.sort_values(["weight", "term"], ascending=False).drop_duplicates(["id", "toxic"])
    heads = heads.sort_values(["toxic", "term", "id"])  # examples with the same leading term share blocks
    place = {k: i for i, k in enumerate(zip(heads["id"], heads["toxic"], strict=True))}
    at = np.array([place[k] for k in zip(matched["id"], matched["toxic"], strict=True)], np.int64)
    norm = np.sqrt(np.bincount(at, matched["weight"].to_numpy() ** 2, len(place)))
    value, term = matched["weight"].to_numpy() / norm[at], matched["term"].to_numpy()
    count = -(-len(place) // BLOCK)
    block_max, blocks = np.zeros((len(words), count)), []
    np.maximum.at(block_max, (term, at // BLOCK), value)
    for b in range(count):
        own = at // BLOCK == b
        terms, inverse = np.unique(term[own], return_inverse=True)
        weights = np.zeros((len(terms), min(BLOCK, len(place) - b * BLOCK)))
        weights[inverse, at[own] - b * BLOCK] = value[own]
        blocks.append((terms, weights))
    rest = held - len(place)
    floor = (toxic - int(heads["toxic"].sum())) / rest if rest else toxic / max(held, 1)
    return Index(words, idf, heads["id"].to_numpy(np.int64), heads["toxic"].to_numpy(np.int64), block_max, blocks,
                 floor)


def score_texts(texts: pa.Array, index: Index, k: int) -> tuple[np.ndarray, list]:
    """Score and evidence of each text."""
    scores, evidence = np.full(len(texts), index.floor), [[]] * len(texts)
    if not len(index.words):
        return scores, evidence
    row, word, n = word_counts(texts)
    term = np.minimum(np.searchsorted(index.words, word), len(index.words) - 1)
    hit = index.words[term] == word
    row, term, weight = row[hit], term[hit], _weigh(n[hit], index.idf[term[hit]])
    cuts = np.append(np.flatnonzero(np.diff(row, prepend=-1)), len(row))
    for lo, hi in itertools.pairwise(cuts):
        query = np.zeros(len(index.words))
        query[term[lo:hi]] = weight[lo:hi] / np.sqrt((weight[lo:hi] ** 2).sum())
        place, near = index.nearest(query, k)
        votes = index.labels[place]
        scores[row[lo]] = (near @ votes + PRIOR * index.floor) / (near.sum() + PRIOR)
        evidence[row[lo]] = [{"example_id": int(index.ids[p]), "similarity": min(float(s), 1.0), "toxic": int(y)}
                             for p, s, y in zip(place, near, votes, strict=True)]
    return scores, evidence


def toxicity(docs: DataFrame, index: Index, text: str = "text", out: str = "toxicity",
             neighbours: int = NEIGHBOURS) -> DataFrame:
    """Add struct ``out``: ``score`` from 0 to 1, ``predicted`` and the neighbours as ``evidence``."""
    prepare(docs.sparkSession)

    def judge(texts: pa.Array) -> pa.Array:
        score, evidence = score_texts(texts, index, neighbours)
        return pa.StructArray.from_arrays(
            [pa.array(score), pa.array((score >= 0.5).astype(np.int32)), pa.array(evidence, EVIDENCE)],
            ["score", "predicted", "evidence"])

    return docs.withColumn(out, text_function(judge, RESULT)(F.col(text).cast("string")))
