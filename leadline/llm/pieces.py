"""SentencePiece encoding and decoding of whole texts.

The library turns spaces into word markers and then merges characters into pieces.
When no piece of the model crosses from a word into the next marker, a text is cut
before each run of markers and every chunk is segmented on its own.  Each task keeps a
table of the distinct chunks it has met, encodes a chunk only when it is new, and joins
the ids back by position.  The ids equal those of encoding the whole text.

A model whose pieces cross markers, or whose normalisation does more than mark spaces,
encodes whole texts instead.  Null and empty texts give no ids, and no ids decode to the
empty text.  Other columns are left alone: both functions work on single columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .words import Words, text_function

MARK = "\N{LOWER ONE EIGHTH BLOCK}"
TABLE_CHUNKS = 150_000
HASHED_BYTES = 64
SLICE_BYTES = 1 << 19
PROBE = "a  b\tc\nD \N{LATIN SMALL LIGATURE FI} e\N{COMBINING ACUTE ACCENT} "


def cuts_at_marks(model: sentencepiece.SentencePieceProcessor) -> bool:
    """True when chunks can be encoded one by one."""
    pieces = (model.id_to_piece(i) for i in range(len(model)))
    return (model.normalize(PROBE) == (MARK + PROBE).replace(" ", MARK)
            and not any(MARK in p.lstrip(MARK) for p in pieces))


class ChunkTable:
    """Ids of the distinct chunks met so far; emptied when it reaches its size limit."""

    def __init__(self, proto: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        self.chunked = cuts_at_marks(self.model)
        self.ids: dict[bytes, np.ndarray] = {}

    def look_up(self, chunks: list[bytes]) -> list[np.ndarray]:
        """Ids of chunks, each given without its first marker."""
        if len(self.ids) > TABLE_CHUNKS:
            self.ids = {}
        new = [c for c in chunks if c not in self.ids]
        found = self.model.encode([c.decode() for c in new], num_threads=1)
        self.ids.update(zip(new, (np.array(i, np.int32) for i in found), strict=True))
        if b"" in new:  # a marker alone; the library gives nothing for an empty text
            self.ids[b""] = np.array([self.model.piece_to_id(MARK)], np.int32)
        return [self.ids[c] for c in chunks]

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self.chunked:
            return pa.array(self.model.encode([t or "" for t in texts.to_pylist()], num_threads=1), pa.list_(pa.int32()))
        w = Words(pc.replace_substring(texts, MARK, " "))
        data, offsets = w.data, w.offsets
        head = np.zeros(len(data) + 1, bool)
        head[offsets] = True
        inner = (data == 32) & ~head[:-1]
        inner[1:] &= data[:-1] != 32
        cuts = np.flatnonzero(head[:-1] | inner)
        starts, ends = cuts + inner[cuts], np.append(cuts[1:], len(data))
        raw, keys = data.tobytes(), w.span_hashes(starts, ends)
        # Long repetitive chunks can share a hash by their structure, so these get a cryptographic digest.
        for k in np.flatnonzero(ends - starts > HASHED_BYTES).tolist():
            keys[k] = int.from_bytes(blake2b(raw[starts[k]:ends[k]], digest_size=8).digest())
        _, first, chunk = np.unique(keys, return_index=True, return_inverse=True)
        known = self.look_up([raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)])
        sizes = np.fromiter(map(len, known), np.int64, len(known))
        begins, counts = np.cumsum(sizes) - sizes, sizes[chunk]
        done = np.concatenate([[0], np.cumsum(counts)])
        flat = np.concatenate([*known, np.zeros(0, np.int32)])
        ids = flat[np.repeat(begins[chunk] - done[:-1], counts) + np.arange(done[-1])]
        return pa.ListArray.from_arrays(done[np.searchsorted(cuts, offsets)].astype(np.int32), pa.array(ids))


def _once(make: Callable) -> Callable:
    """Call ``make`` at the first use in each task."""
    held = []

    def get():
        if not held:
            held.append(make())
        return held[0]

    return get


def encoder(proto: bytes) -> Callable:
    """Column function from text to its ids under a model given as the bytes of its file."""
    table = _once(lambda: ChunkTable(proto))
    return text_function(lambda texts: table().encode(texts), pa.list_(pa.int32()), SLICE_BYTES)


def decoder(proto: bytes) -> Callable:
    """Column function from ids to the text that the library's ``decode`` gives."""
    model = _once(lambda: sentencepiece.SentencePieceProcessor(model_proto=proto))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids, bounds = batch.values.to_numpy(zero_copy_only=False), batch.offsets.to_numpy()
            null = batch.is_null().to_numpy(zero_copy_only=False)
            yield pa.array(["" if n else model().decode(ids[a:b].tolist()) for a, b, n in
                            zip(bounds[:-1], bounds[1:], null, strict=True)], pa.string())

    return F.arrow_udf(run, StringType())


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()
