"""Licence notices in texts, found by MinHash of short windows.

Each notice and each text is read in overlapping windows of WINDOW word pairs.
A window's MinHash values are the least of its pairs under several hash
functions, each a band of its own. A window that has the part j of its pairs in
common with one of a notice shares one of b values with probability
1 - (1 - j) ** b: 0.9998 for j = 0.65 and the eight bands used. Where a text
shares a value, the notice is verified by the part of its word pairs that the
text has there. The words that tell a licence from its relatives, such as Affero,
ND or the version, must all be there, in order. Notices too short for a window are
looked for by their last word pair.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .words import Words, mix, slices, windows

WINDOW, BANDS = 4, 8
#: The part of a notice's word pairs that a text must have in a stretch as long as the notice.
CONTAINED = 0.8

#: Customary notices by SPDX identifier, one a line; those that name no version stand for any. Words in brackets must match exactly.
NOTICES = {
    "Apache-2.0": "Licensed under the [Apache License, Version 2.0]",
    "MIT": "Released under the [MIT License]",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "GPL-3.0": "This work is licensed under the [GNU General Public License, version 3]",
    "GPL-2.0": "This work is licensed under the [GNU General Public License, version 2]",
    "GPL-text": "you can redistribute it and/or modify it under the terms of the [GNU General Public License] as published by the Free Software Foundation",
    "LGPL-text": "you can redistribute it and/or modify it under the terms of the [GNU Lesser General Public License] as published by the Free Software Foundation",
    "AGPL-text": "you can redistribute it and/or modify it under the terms of the [GNU Affero General Public License] as published by the Free Software Foundation",
    "MPL-2.0": "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]",
    "CC-text": "This work is licensed under a [Creative Commons Attribution International License]",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "Unlicense": "This is free and unencumbered software released into the public domain\nunder [the Unlicense]",
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages",
    "BSL-1.0": "Distributed under the [Boost Software License, Version 1.0]",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
}
#: Names of licences with their versions; notices say that a work is under them.
NAMES = {
    "Apache": ("Apache License", "1.1 2.0"),
    "GPL": ("GNU General Public License", "1 2 3"),
    "LGPL": ("GNU Lesser General Public License", "2.1 3"),
    "AGPL": ("GNU Affero General Public License", "3"),
    "GFDL": ("GNU Free Documentation License", "1.1 1.2 1.3"),
    "MPL": ("Mozilla Public License", "1.0 1.1 2.0"),
    "EPL": ("Eclipse Public License", "1.0 2.0"),
    "EUPL": ("European Union Public Licence", "1.0 1.1 1.2"),
    "CDDL": ("Common Development and Distribution License", "1.0 1.1"),
    "CPL": ("Common Public License", "1.0"),
    "BSL": ("Boost Software License", "1.0"),
    "OFL": ("SIL Open Font License", "1.0 1.1"),
    "AFL": ("Academic Free License", "2.1 3.0"),
    "OSL": ("Open Software License", "2.1 3.0"),
    "Artistic": ("Artistic License", "1.0 2.0"),
    "MIT": ("MIT License", ""),
    "ISC": ("ISC License", ""),
    "Zlib": ("zlib License", ""),
    "PostgreSQL": ("PostgreSQL License", ""),
    "WTFPL": ("Do What The Fuck You Want To Public License", ""),
    "MS-PL": ("Microsoft Public License", ""),
    "BSD-2-Clause": ("BSD 2-Clause License", ""),
    "BSD-3-Clause": ("BSD 3-Clause License", ""),
}
CREATIVE_COMMONS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}


def _all_notices() -> dict[str, str]:
    """NOTICES with those that NAMES, Creative Commons and SPDX tags give."""
    more: dict[str, list[str]] = {k: [v] for k, v in NOTICES.items()}
    for short, (name, versions) in NAMES.items():
        for version in versions.split() or [""]:
            spdx = "-".join(filter(None, (short, version if "." in version or not version else version + ".0")))
            forms = [f"{name}, version {version}", f"{name} v{version}", f"{name} v. {version}", f"{name} {version}"] if version else [name]
            more.setdefault(spdx, []).extend([*(f"under the [{form}]" for form in forms), f"[SPDX-License-Identifier: {spdx}]"])
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        name = "-".join(CREATIVE_COMMONS[k] for k in kind.split("-"))
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            spdx = f"CC-{kind}-{version}"
            more[spdx] = [f"Licensed under [CC {kind} {version}]", f"under a [Creative Commons {name} {version}]", f"[SPDX-License-Identifier: {spdx}]"]
    for spdx in ("Unlicense", "CC0-1.0"):
        more[spdx].append(f"[SPDX-License-Identifier: {spdx}]")
    return {k: "\n".join(v) for k, v in more.items()}


_GAPS = np.ones(256, bool)
_GAPS[48:58] = _GAPS[65:91] = _GAPS[97:123] = _GAPS[128:] = False


def _bands(pairs: np.ndarray) -> Iterator[np.ndarray]:
    """For each band the MinHash value of every window of pairs."""
    for band in range(BANDS):
        value = mix(pairs ^ np.uint64(0x632BE59BD9B4E019 * (band + 1) % (1 << 64)))
        least = np.minimum(value[:-1], value[1:])
        yield np.minimum(least[:-2], least[2:])


class Templates:
    """The word pairs of all notices, and the MinHash values of their windows."""

    def __init__(self, notices: dict[str, str]):
        lines = [(name, line) for name, text in notices.items() for line in text.split("\n")]
        read = lambda texts: Words(pa.array(texts, pa.string()), lower=True, gaps=_GAPS)
        words, told = read([line for _, line in lines]), read(["".join(re.findall(r"\[(.*?)\]", line)) for _, line in lines])
        self.names = [name for name, _ in lines]
        self.told = [set(windows(told.hashes[a:b], 2).tolist()) for a, b in zip(told.first, told.first[1:])]
        self.short = np.array([windows(words.hashes[b - 2 : b], 2)[0] for a, b in zip(words.first, words.first[1:]) if 2 <= b - a <= WINDOW], np.uint64)
        self.pairs = [np.unique(windows(words.hashes[a:b], 2)) for a, b in zip(words.first, words.first[1:])]
        each = [list(_bands(windows(words.hashes[a:b], 2))) for a, b in zip(words.first, words.first[1:])]
        self.bands = [np.unique(np.concatenate([x[k] for x in each])) for k in range(BANDS)]

    def search(self, pairs: np.ndarray) -> np.ndarray:
        """Places of pairs where a window shares a value with a notice."""
        hit = np.isin(pairs, self.short)
        if len(pairs) >= WINDOW:
            for values, known in zip(_bands(pairs), self.bands):
                hit[: len(values)] |= known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values
        return np.flatnonzero(hit)

    def verify(self, pairs: np.ndarray, hits: np.ndarray) -> list[tuple[str, int, int, float]]:
        """Name, first word, number of words and contained part of each notice near the hits."""
        found, there = [], set(pairs.tolist())
        for name, own, told in zip(self.names, self.pairs, self.told):
            if not told <= there:
                continue
            near = np.unique(np.clip(hits[:, None] + np.arange(-len(own), WINDOW), 0, len(pairs) - 1))
            same = near[np.isin(pairs[near], own)]
            last = -1
            for start in same.tolist():
                if start > last:
                    stretch = pairs[start : start + len(own) + 1]
                    part = len(np.intersect1d(stretch, own)) / len(own)
                    if part >= CONTAINED and told <= set(stretch.tolist()):
                        found.append((name, start, len(own) + 1, part))
                        last = start + len(own)
        meet = lambda x, y: x[1] < y[1] + y[2] and y[1] < x[1] + x[2]
        inside = lambda x, y: y[1] <= x[1] and x[1] + x[2] <= y[1] + y[2]
        rank = lambda x: (x[3] == 1, x[2], x[3])
        worse = lambda x, y: rank(x) < rank(y) and meet(x, y) and (x[0] == y[0] or y[3] == 1 and (x[3] < 1 or inside(x, y)))
        return [x for x in dict.fromkeys(found) if not any(worse(x, y) for y in found)]


def _scan(batches: Iterator[pa.RecordBatch], notices: dict[str, str]) -> Iterator[pa.RecordBatch]:
    templates = Templates(notices)
    kind = pa.list_(pa.struct([("licence", pa.string()), ("start", pa.int32()), ("words", pa.int32()), ("contained", pa.float64())]))
    for part in (s for b in batches for s in slices(b, "text")):
        words = Words(part.column("text"), lower=True, gaps=_GAPS)
        pairs = windows(words.hashes, 2)
        hits, found = templates.search(pairs), [[] for _ in range(part.num_rows)]
        row = np.searchsorted(words.first, hits, "right") - 1
        for k in np.unique(row):
            low, high = words.first[k], words.first[k + 1] - 1
            own = hits[(row == k)] - low
            found[k] = [dict(zip(("licence", "start", "words", "contained"), x)) for x in templates.verify(pairs[low:high], own)] if high > low else []
        yield pa.record_batch([part.column("doc_id"), pa.array(found, kind)], ["doc_id", "notices"])


def licence_notices(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """Every row of docs (doc_id, text) with the licence notices in its text.

    notices is an array of licence, start (number of the first word), words and
    contained (the part of the notice's word pairs that is there); it is empty
    for a text without notices, or null. Case and punctuation do not matter. Of
    notices that overlap an exact one, only the exact one is given, and of exact
    ones inside each other the longest. The notices looked for are those of common
    SPDX licences, or the given ones by name, one a line.
    """
    notices = _all_notices() if notices is None else notices
    return docs.select("doc_id", "text").mapInArrow(
        lambda b: _scan(b, notices), "doc_id long, notices array<struct<licence:string,start:int,words:int,contained:double>>"
    )
