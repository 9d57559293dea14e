"""Texts split into terms, as Arrow strings.

A term is a run of letters, or of letters and digits, with A-Z in lower case.  All
characters outside ASCII count as letters.  Work goes through the texts in pieces of about ``PIECE_BYTES``, however
long or short they are, so memory stays bounded and counts are summed before they
leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from .words import Words, slices, text_bytes

PIECE_BYTES = 4 << 20


def pieces(batches: Iterator[pa.RecordBatch], text: str, limit: int = PIECE_BYTES) -> Iterator[pa.Table]:
    """Join short batches and cut long ones, so that each piece has about ``limit`` bytes of ``text``."""
    held, size = [], 0
    for batch in batches:
        start = 0
        for texts in slices(batch.column(text), limit):
            held.append(batch.slice(start, len(texts)))
            start, size = start + len(texts), size + len(text_bytes(texts)[0])
            if size >= limit:
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
                pa.default_memory_pool().release_unused()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


class _Terms(Words):
    def __init__(self, texts: pa.Array, digits: bool):
        super().__init__(texts, fold=True)
        self.digits = digits

    @cached_property
    def solid(self) -> np.ndarray:
        solid = (self.data >= 128) | ((self.data - np.uint8(ord("a"))) < 26)
        return solid | ((self.data - np.uint8(ord("0"))) < 10) if self.digits else solid


def split_terms(texts: pa.Array | pa.ChunkedArray, digits: bool = False) -> tuple[np.ndarray, pa.Array]:
    """Row and spelling of every term of the texts, in order; null counts as empty."""
    found = _Terms(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts, digits)
    offsets = np.concatenate([[0], np.cumsum(found.ends - found.starts)])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(found.data[found.solid])]
    return found.row_of, pa.Array.from_buffers(pa.large_string(), len(found.starts), buffers)
