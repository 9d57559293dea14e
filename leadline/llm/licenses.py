"""Licence statements inside documents, found by their word shingles.

The text is read in overlapping windows of several sizes, and each template is looked for
in the size that fits it: its shingles always lie whole in one window and make up at least
a quarter of it.  A window and a template share a MinHash band with the probability of
their similarity, so with ``BANDS`` bands a statement is missed with a probability below
0.0001.  Retrieved templates are then verified exactly: at least ``CONTAINED`` of the
template's shingles occur in the window.  Among overlapping finds of one text the template
with more matched shingles counts.

Words are compared in lower case (A-Z) without punctuation at their ends.  Null and
short texts hold no statement.  A statement that occurs several times is reported each
time.  Other columns pass through; ``out`` names the added array and replaces a column of
that name.
"""

from __future__ import annotations

from bisect import bisect

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import Words, mix, prepare, text_function

SHINGLE = 3
BANDS = 36
CONTAINED = 0.8
FOUND = pa.list_(pa.struct([("license", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                            ("contained", pa.float64())]))
# SPDX identifiers and public statements by which a text says that it is under the licence.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the License"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3"],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2"],
    "GPL": ["under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "LGPL": ["under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}
_EDGE = np.isin(np.arange(256), list(b".,;:!?()[]{}\"'"))


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``SHINGLE`` words that lies in one text, and its first word's index; 0 elsewhere."""
    w = Words(texts, fold=True)
    starts, ends = w.starts.copy(), w.ends.copy()
    for _ in range(2):
        starts += _EDGE[w.data[starts]] & (ends - starts > 1)
        ends -= _EDGE[w.data[ends - 1]] & (ends - starts > 1)
    h = w.span_hashes(starts, ends)
    out = np.zeros(len(h), np.uint64)
    n = max(len(h) - SHINGLE + 1, 0)
    if n:
        runs = h[:n]
        for k in range(1, SHINGLE):
            runs = mix(runs, k) + h[k:n + k]
        whole = w.row_of[:n] == w.row_of[SHINGLE - 1:]
        out[:n] = np.where(whole, mix(runs), 0)
    return out, w.bounds


class Templates:
    """Templates by window size, with the MinHash values that retrieve them."""

    def __init__(self, templates: dict[str, list[str]]):
        self.names, self.sets, self.sizes = [], [], {}
        for name, texts in templates.items():
            for text in texts:
                values = np.unique(shingles(pa.array([text]))[0])
                self.sets.append(values[values > 0])
                self.names.append(name)
                half = 1 << int(np.ceil(np.log2(max(len(self.sets[-1]), 2))))
                self.sizes.setdefault(half, []).append(len(self.sets) - 1)
        self.salts = mix(np.arange(BANDS, dtype=np.uint64), 5) | np.uint64(1)

    def bands(self, half: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per band, the sorted MinHash values of the templates of one size and the templates they belong to."""
        out = []
        for salt in self.salts:
            lowest = np.array([(self.sets[t] * salt).min() for t in self.sizes[half]], np.uint64)
            out.append((np.sort(lowest), np.array(self.sizes[half])[np.argsort(lowest)]))
        return out

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """Statements in each text."""
        runs, bounds = shingles(texts)
        finds = []
        for half in self.sizes if len(runs) else ():
            heads, pairs = np.arange(0, len(runs), half), set()
            for salt, (values, templates) in zip(self.salts, self.bands(half), strict=True):
                # The salted values order the shingles; an all-zero gap between texts must not win.
                lowest = np.minimum.reduceat(np.where(runs > 0, runs * salt, ~np.uint64(0)), heads)
                window = np.minimum(lowest, np.append(lowest[1:], ~np.uint64(0)))
                first, last = (np.searchsorted(values, window, side) for side in ("left", "right"))
                pairs |= {(k, t) for k in np.flatnonzero(last > first) for t in templates[first[k]:last[k]]}
            for k, t in pairs:
                finds += self._verify(runs, bounds, int(heads[k]), half, int(t))
        out = [[] for _ in range(len(texts))]
        for start, stop, share, t, _ in _strongest(finds):
            row = int(np.searchsorted(bounds, start, "right")) - 1
            out[row].append({"license": self.names[t], "first_word": start - int(bounds[row]),
                             "last_word": stop - int(bounds[row]), "contained": share})
        return out

    def _verify(self, runs: np.ndarray, bounds: np.ndarray, start: int, half: int, t: int) -> list[tuple]:
        """Occurrences of a template in a window: (first word, last word, share, template, matched shingles)."""
        wanted, found = self.sets[t], []
        places = start + np.flatnonzero(np.isin(runs[start:start + 2 * half], wanted))
        while len(places):
            end = min(places[0] + len(wanted) * 3 // 2, bounds[np.searchsorted(bounds, places[0], "right")])
            own = places[places < end]
            matched = len(np.unique(runs[own]))
            if matched >= CONTAINED * len(wanted):
                found.append((int(own[0]), int(own[-1]) + SHINGLE - 1, matched / len(wanted), t, matched))
                places = places[len(own):]
            else:
                places = places[1:]
        return found


def _strongest(finds: list[tuple]) -> list[tuple]:
    """Finds without those that overlap a find with more matched shingles, in order of place."""
    kept: list[tuple] = []  # in order of place; they never overlap, so only the neighbours of a new one can
    for find in sorted(set(finds), key=lambda f: (-f[4], -f[2], f)):
        at = bisect(kept, find)
        if (at == 0 or kept[at - 1][1] < find[0]) and (at == len(kept) or find[1] < kept[at][0]):
            kept.insert(at, find)
    return kept


def license_statements(docs: DataFrame, text: str = "text", out: str = "licenses",
                       templates: dict[str, list[str]] | None = None) -> DataFrame:
    """Add array ``out`` with the licence, word positions and matched share of each statement."""
    prepare(docs.sparkSession)
    known = Templates(templates or TEMPLATES)
    return docs.withColumn(out, text_function(lambda t: pa.array(known.find(t), FOUND), FOUND)(F.col(text).cast("string")))
