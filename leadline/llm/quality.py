"""Rule-based quality filter: a short-circuit cascade over whole texts.

Every text first gets its base measures (:data:`MEASURES`).  Texts that fail
the base check are rejected; the others pass through a list of rules, and a
text that one rule rejects is not shown to the rules after it.  The order
comes from a bounded sample of the texts: each rule is timed and its rejections
counted there, and rules with more rejections per second run first.  The order
changes only the cost: a text is kept when no rule rejects it.

Null and empty texts have no words and fail the base check.  Repeated rows are
judged alike.  Other columns pass through; ``out`` names the added struct, and
a column that already has that name is replaced.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import Words, mix, prepare, segment_sums, slices, text_function

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SAMPLE_ROWS = 2000
RESULT = pa.struct([*((m, pa.int64()) for m in MEASURES), ("base_failed", pa.bool_()), ("kept", pa.bool_())])

Rule = Callable[[Words], np.ndarray]


def _byte_share(w: Words, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return segment_sums(wanted[w.data], w.offsets), np.diff(w.bounds)


def _table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SYMBOL, _BANG = _table(SYMBOLS), _table(b"!")
_UPPER, _LOWER = _table(bytes(range(65, 91))), _table(bytes(range(97, 123)))
# First bytes of characters beyond ASCII, without those of common signs such as « and the dash.
_OTHER = _table(bytes(b for b in range(0xC3, 0xF0) if b != 0xE2))


def mostly_symbols(w: Words) -> np.ndarray:
    """More than one symbol of markup, tables or code for every five words."""
    symbols, words = _byte_share(w, _SYMBOL)
    return 5 * symbols > words


def shouting(w: Words) -> np.ndarray:
    """More capital than small letters (A-Z against a-z), in texts that consist mostly of these letters."""
    upper, _ = _byte_share(w, _UPPER)
    lower, _ = _byte_share(w, _LOWER)
    other, _ = _byte_share(w, _OTHER)
    return (upper > lower) & (upper + lower > other)


def exclaiming(w: Words) -> np.ndarray:
    """More than one exclamation mark for every four words."""
    marks, words = _byte_share(w, _BANG)
    return 4 * marks > words


def repeated_lines(w: Words) -> np.ndarray:
    """More than half of the lines that hold words repeat an earlier line."""
    repeats, lines = _line_repeats(w)
    return 2 * repeats > lines


RULES: tuple[Rule, ...] = (repeated_lines, mostly_symbols, shouting, exclaiming)


def _first_seen(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """True where a value occurs for the first time in its row."""
    _, first = np.unique(values ^ mix(rows.astype(np.uint64)), return_index=True)
    out = np.zeros(len(values), bool)
    out[first] = True
    return out


def _line_repeats(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the lines with a word that equal an earlier line, and all lines with a word."""
    breaks = np.flatnonzero(w.data == 10)
    starts = np.sort(np.concatenate([w.offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([breaks, w.offsets[1:]]), kind="stable")
    filled = np.searchsorted(w.starts, ends) > np.searchsorted(w.starts, starts)
    starts, ends = starts[filled], ends[filled]
    row = np.searchsorted(w.offsets, starts, "right") - 1
    bounds = np.searchsorted(row, np.arange(w.rows + 1))
    fresh = segment_sums(_first_seen(w.span_hashes(starts, ends), row), bounds)
    return np.diff(bounds) - fresh, np.diff(bounds)


def _repeated_words(w: Words, width: int = 3) -> np.ndarray:
    """Per text, the words inside some run of ``width`` words that the text holds twice or more."""
    h, row = w.hashes, w.row_of
    covered = np.zeros(len(h), bool)
    if len(h) >= width:
        runs = mix(mix(mix(h[:-2]) + h[1:-1]) + h[2:]) ^ mix(row[:-2].astype(np.uint64))
        inside = row[:-2] == row[2:]
        at = np.flatnonzero(inside)
        order = at[np.argsort(runs[at])]
        same = runs[order[1:]] == runs[order[:-1]]
        twice = np.concatenate([order[1:][same], order[:-1][same]])
        for k in range(width):
            covered[twice + k] = True
    return segment_sums(covered, w.bounds)


def measure(w: Words) -> dict[str, np.ndarray]:
    points = (w.data & 0xC0) != 0x80
    return {
        "n_words": np.diff(w.bounds),
        "word_chars": segment_sums(points & w.solid, w.offsets),
        "n_symbols": _byte_share(w, _SYMBOL)[0],
        "n_dup_lines": _line_repeats(w)[0],
        "n_repeat_words": _repeated_words(w),
    }


def fails_base(measures: dict) -> np.ndarray | Column:
    """Too few words, or too many of them in repeated runs."""
    n = measures["n_words"]
    return (n < MIN_WORDS) | (100 * measures["n_repeat_words"] > MAX_REPEAT_PERCENT * n)


def order_rules(sample: pa.Array, rules: Sequence[Rule] = RULES) -> list[Rule]:
    """Rules by rejected sample texts per second of work, the best first."""
    gain = {}
    for rule in rules:
        began, rejected = time.perf_counter(), 0
        for part in slices(sample):
            rejected += int(rule(Words(part)).sum())
        gain[rule] = rejected / max(time.perf_counter() - began, 1e-9)
    return sorted(rules, key=lambda r: -gain[r])


def cascade(texts: pa.Array, alive: np.ndarray, rules: Sequence[Rule]) -> np.ndarray:
    """Positions out of ``alive`` that no rule rejects; later rules see only survivors."""
    for rule in rules:
        if not len(alive):
            break
        alive = alive[~rule(Words(texts.take(pa.array(alive))))]
    return alive


def quality(docs: DataFrame, text: str = "text", out: str = "quality", rules: Sequence[Rule] = RULES,
            sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add struct ``out``: the measures, ``base_failed`` and ``kept``.

    ``sample_rows`` bounds the texts read to order the rules; it has no effect on the result.
    """
    prepare(docs.sparkSession)
    sample = docs.select(F.col(text).cast("string")).take(sample_rows)
    ordered = order_rules(pa.array([r[0] for r in sample], pa.string()), rules)

    def judge(texts: pa.Array) -> pa.Array:
        found = measure(Words(texts))
        failed = fails_base(found)
        kept = np.zeros(len(texts), bool)
        kept[cascade(texts, np.flatnonzero(~failed), ordered)] = True
        return pa.StructArray.from_arrays([*(pa.array(found[m]) for m in MEASURES), pa.array(failed), pa.array(kept)],
                                          [*MEASURES, "base_failed", "kept"])

    return docs.withColumn(out, text_function(judge, RESULT)(F.col(text).cast("string")))
