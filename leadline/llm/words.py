"""Vectorised splitting of UTF-8 text columns into hashed words.

Operators that look at every word of a corpus work on whole Arrow string
arrays.  :class:`Words` finds the words of many texts with a few numpy passes
over their joined bytes and gives each word a 64-bit hash, so no Python object
is made per word.  A word is a run of characters other than space, tab, line
feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ..session import ship_package

SLICE_BYTES = 1 << 18
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1000
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            step = np.full(size, _BASE, np.uint64)
            back = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
            step[0] = back[0] = 1
            self.up, self.down = np.cumprod(step), np.cumprod(back)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def mix(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    h = h + np.uint64((salt * 0xD1B54A32D192ED03 + 0x632BE59BD9B4E019) & _MASK)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array and the row offsets into them; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut an array into runs of rows of about ``limit`` bytes; one longer text stays whole."""
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield texts.slice(start, stop - start)
        start = stop


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring bounds; an empty segment gives 0."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def distinct_in_rows(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, value, count) for each distinct value of each row, in order of row."""
    order = np.argsort(values ^ mix(rows.astype(np.uint64)))
    r, v = rows[order], values[order]
    new = np.ones(len(order), bool)
    new[1:] = (r[1:] != r[:-1]) | (v[1:] != v[:-1])
    at = np.flatnonzero(new)
    counts = np.diff(np.append(at, len(order)))
    back = np.argsort(r[at], kind="stable")
    return r[at][back], v[at][back], counts[back]


class Words:
    """The words of an array of texts, in order.

    ``hashes`` has one value per word and ``bounds[i]:bounds[i + 1]`` are the
    words of text ``i``.  With ``fold`` the letters A-Z count as a-z.
    """

    def __init__(self, texts: pa.Array, fold: bool = False):
        data, self.offsets = text_bytes(texts)
        if fold:
            data = data + (((data - np.uint8(65)) < 26) * np.uint8(32))
        self.data, self.rows = data, len(texts)

    @cached_property
    def solid(self) -> np.ndarray:
        """True for each byte that belongs to a word."""
        return ~((self.data == 32) | ((self.data - np.uint8(9)) <= 4))

    @cached_property
    def _edges(self) -> tuple[np.ndarray, np.ndarray]:
        solid = self.solid
        first, last = solid.copy(), solid.copy()
        if len(solid):
            first[1:] &= ~solid[:-1]
            last[:-1] &= ~solid[1:]
            held = self.offsets[1:] > self.offsets[:-1]
            heads, tails = self.offsets[:-1][held], self.offsets[1:][held] - 1
            first[heads], last[tails] = solid[heads], solid[tails]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    @property
    def starts(self) -> np.ndarray:
        return self._edges[0]

    @property
    def ends(self) -> np.ndarray:
        return self._edges[1]

    @cached_property
    def bounds(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.offsets)

    @cached_property
    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.bounds))

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each span; equal spans have equal hashes."""
        return mix((self._sums[ends] - self._sums[starts]) * _POWERS.upto(len(self.data) + 1)[1][starts])

    @cached_property
    def _sums(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _POWERS.upto(len(self.data))[0], out=sums[1:])
        return sums

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``width`` words and the bounds of each text's runs.

        A text with fewer words, but at least one, has its whole sequence as its only run.
        """
        h, n = self.hashes, np.diff(self.bounds)
        runs = np.where(n >= width, n - width + 1, np.minimum(n, 1))
        bounds = np.concatenate([[0], np.cumsum(runs)])
        row = np.repeat(np.arange(self.rows), runs)
        first = np.arange(bounds[-1]) - bounds[row] + self.bounds[row]
        padded = np.concatenate([h, np.zeros(width, np.uint64)])
        out = np.zeros(len(first), np.uint64)
        for k in range(width):
            own = first + k < self.bounds[row + 1]
            out = np.where(own, mix(out ^ padded[first + k], k + 1), out)
        return out, bounds


def prepare(spark: SparkSession) -> None:
    """Let the session run this package's Python code, with Arrow batches small enough for whole texts.

    A session that sets its own batch size keeps it.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_ROWS))


def text_function(work: Callable[[pa.Array], pa.Array], kind: pa.DataType, limit: int = SLICE_BYTES) -> Callable:
    """A column function that applies ``work`` to whole texts, slice by slice."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [work(texts).cast(kind) for texts in slices(batch, limit)]
            yield pa.concat_arrays(parts) if parts else pa.array([], kind)
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(run, from_arrow_type(kind))
