"""Licence notices in documents, found by the Dice coefficient of word bigrams with licence templates."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from channelmix.llm.shingles import PUNCTUATION, ngram_hashes, number_points, text_chunks, word_hashes, word_spans



def _full(name: str) -> str:
    return (files(__package__) / "license_texts" / f"{name}.txt").read_text(encoding="utf-8")


#: What the Affero licence says beyond the GPL, whose text it otherwise shares.
_AFFERO = """Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently offer all users
interacting with it remotely through a computer network (if your version supports such interaction) an opportunity to receive the Corresponding Source of
your version by providing access to the Corresponding Source from a network server at no charge, through some standard or customary means of facilitating
copying of software."""

_GNU = ("Licensed under the GNU {} Public License.", "This work is licensed under the GNU {} Public License, version 3.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
    "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
_CC = "Licensed under CC {} 4.0.", "This work is licensed under a Creative Commons {} 4.0 International License."

#: Notices by which texts commonly declare a licence, and full texts. Numbers such as versions are not compared.
NOTICES: dict[str, tuple[str, ...]] = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        _full("Apache-2.0"),
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:",
        _full("MIT"),
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        _GNU[0].format("General"), _full("GPL-2"), _full("GPL-3"),
    ),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:", "Released under the BSD License.", _full("BSD-3")),
    "MPL": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", _full("MPL-2.0")),
    "CC-BY": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC0": ("This work is dedicated to the public domain under CC0 1.0 Universal.", _full("CC0-1.0")),
    "LGPL": (
        *(t.format("Lesser General") for t in _GNU), *(t.format("Library General") for t in _GNU), _full("LGPL-2.1"), _full("LGPL-3"),
    ),
    "AGPL": (*(t.format("Affero General") for t in _GNU), _full("GPL-3") + _AFFERO),
    "EPL": (
        "Licensed under the Eclipse Public License, version 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0",
    ),
    "ISC": ("Released under the ISC License.", _full("ISC").split("\n\n")[0], _full("ISC")),
    "Unlicense": ("Released under the Unlicense.", _full("Unlicense").split("\n\n")[0], _full("Unlicense")),
    "CC-BY-ND": (_CC[0].format("BY-ND"), _CC[1].format("Attribution-NoDerivatives")),
    "CC-BY-NC-SA": (_CC[0].format("BY-NC-SA"), _CC[1].format("Attribution-NonCommercial-ShareAlike")),
    "CC-BY-NC-ND": (_CC[0].format("BY-NC-ND"), _CC[1].format("Attribution-NonCommercial-NoDerivatives")),
}
#: Identifiers of the licences as source files and package lists state them.
IDENTIFIERS = {
    "Apache": "Apache-2.0", "MIT": "MIT", "GPL": "GPL-3.0", "BSD": "BSD-3-Clause", "MPL": "MPL-2.0", "LGPL": "LGPL-3.0", "AGPL": "AGPL-3.0",
    "EPL": "EPL-2.0", "ISC": "ISC", "Unlicense": "Unlicense", "CC0": "CC0-1.0", "CC-BY": "CC-BY-4.0", "CC-BY-SA": "CC-BY-SA-4.0",
    "CC-BY-NC": "CC-BY-NC-4.0", "CC-BY-ND": "CC-BY-ND-4.0", "CC-BY-NC-SA": "CC-BY-NC-SA-4.0", "CC-BY-NC-ND": "CC-BY-NC-ND-4.0",
}
for _name, _identifier in IDENTIFIERS.items():
    NOTICES[_name] += (f"SPDX-License-Identifier: {_identifier}",)
    if _name.startswith("CC-"):
        NOTICES[_name] += (f"License: {_identifier}",)
    if _name in ("GPL", "LGPL", "AGPL"):
        NOTICES[_name] += (f"Distributed under the terms of the GNU {_name} v3.", f"Licensed under the GNU {_name} v3.")
NOTICES["Apache"] += ("Licensed under the Apache-2.0 license.",)
NOTICES["BSD"] += ("Licensed under the BSD 3-Clause License.",)

#: A notice that differs from its template in the licence's own name is another licence's. Templates with such a name match only spans with one.
OWN_NAMES = (
    "Apache License", "GNU General", "GNU Lesser", "GNU Library", "GNU Affero", "Mozilla Public", "Eclipse Public", "MIT License", "BSD License", "ISC License", "the Unlicense",
    "GNU GPL", "GNU LGPL", "GNU AGPL", *(f"Identifier {i.split('-')[0]}" for i in IDENTIFIERS.values()))
#: Least Dice coefficient of a notice and a template.
LEAST_DICE = 0.8


def _bigrams(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bigram hashes of a text's words with every number alike, and first and last byte of each word."""
    start, end, _ = word_spans(data, rows, PUNCTUATION, number_points(data))
    words = word_hashes(data, start, end)
    number = (data[start] >= ord("0")) & (data[start] <= ord("9"))
    return ngram_hashes(np.where(number, np.uint64(0), words), 2), start, end


@dataclass
class Template:
    """The distinct bigrams of a notice, and how many bigrams it has in all."""

    name: str
    own: np.ndarray
    length: int
    names: np.ndarray  #: those of its bigrams that are names of licences

    @classmethod
    def read(cls, name: str, text: str) -> Template:
        data = np.frombuffer(text.encode(), np.uint8)
        found = _bigrams(data, np.array([0, len(data)]))[0]
        known = np.frombuffer("\n".join(OWN_NAMES).encode(), np.uint8)
        names = _bigrams(known, np.array([0, len(known)]))[0][::2]
        return cls(name, np.unique(found), len(found), np.intersect1d(found, names))

    def spans(self, bigrams: np.ndarray, hits: np.ndarray, stops: np.ndarray, least: float) -> Iterator[tuple[int, float, int, int]]:
        """Spans of bigrams like the template: shared bigrams, dice, first and last bigram.

        hits are the places of the template's bigrams, stops the end of the text at each
        hit. The likest span starts and ends with a run of hits, so only such are compared.
        """
        # Fewer shared bigrams can't reach the least coefficient, nor can longer spans.
        need = max(1, int(np.ceil(least / (2 - least) * len(self.own) - 1e-9)))
        reach = int(self.length * (2 - least) / least) + 1
        if len(hits) < need:
            return
        dense = np.zeros(len(hits), bool)
        dense[:len(hits) - need + 1] = hits[need - 1:] - hits[:len(hits) - need + 1] < reach
        dense[1:] &= (hits[1:] != hits[:-1] + 1) | (stops[1:] != stops[:-1])
        next_start = 0
        for k in np.flatnonzero(dense).tolist():
            start = int(hits[k])
            if start < next_start:
                continue
            part = bigrams[start:min(start + reach, int(stops[k]))]
            new = np.zeros(len(part), bool)
            new[np.unique(part, return_index=True)[1]] = True
            shared = np.cumsum(new & np.isin(part, self.own))
            if shared[-1] < need:
                # Each step to the right can add only one bigram; the next text starts anew.
                next_start = min(start + need - int(shared[-1]), int(stops[k]) + 1)
                continue
            dice = 2 * shared / (np.cumsum(new) + len(self.own))
            if len(self.names):
                dice[np.cumsum(np.isin(part, self.names)) == 0] = 0
            last = int(np.argmax(dice))
            if dice[last] >= least:
                yield int(shared[last]), float(dice[last]), start, start + last


def scan(
    docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, least: float = LEAST_DICE, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Every licence notice in every whole text.

    A notice may share its line with other text or span several lines. Of overlapping ones
    the one that shares most wording with its template counts. Returns id_col, license,
    dice, and start and end of the notice
    in bytes of the text, in the text's order; a document may have several rows or none.
    Null and empty texts have none; repeated rows give repeated results; other columns are
    ignored.
    """
    templates = [Template.read(name, text) for name, texts in notices.items() for text in texts]
    wording = np.unique(np.concatenate([np.zeros(0, np.uint64), *(t.own for t in templates)]))
    users = [np.isin(wording, t.own) for t in templates]
    table = np.zeros(1 << 20, bool)
    table[wording >> np.uint64(44)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_of, found = [], []
            for first, data, rows in text_chunks(batch.column(1)):
                bigrams, start, end = _bigrams(data, rows)
                text = np.searchsorted(rows, start, side="right") - 1
                hits = np.flatnonzero(table[bigrams >> np.uint64(44)])
                hits = hits[text[hits] == text[hits + 1]]
                if not len(hits):
                    continue
                at = np.minimum(np.searchsorted(wording, bigrams[hits]), len(wording) - 1)
                known = wording[at] == bigrams[hits]
                hits, at = hits[known], at[known]
                stops = np.searchsorted(text, text[hits], side="right") - 1
                spans = []
                for template, uses in zip(templates, users, strict=True):
                    own = uses[at]
                    spans += [(*span, template.name) for span in template.spans(bigrams, hits[own], stops[own], least)]
                taken: list[tuple[int, int]] = []
                for _, dice, a, b, name in sorted(spans, key=lambda s: (-s[0], -s[1], s[2:])):
                    # Places in taken are sorted and apart from each other.
                    k = bisect(taken, (a, b))
                    if (k and taken[k - 1][1] >= a) or (k < len(taken) and taken[k][0] <= b):
                        continue
                    taken.insert(k, (a, b))
                    row_of.append(first + int(text[a]))
                    found.append((name, dice, int(start[a] - rows[text[a]]), int(end[b + 1] - rows[text[a]])))
            order = sorted(range(len(found)), key=lambda k: (row_of[k], found[k][2]))
            row_of, found = [row_of[k] for k in order], [found[k] for k in order]
            columns = list(zip(*found, strict=True)) or [[]] * 4
            types = pa.string(), pa.float64(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row_of, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                names=[id_col, "license", "dice", "start", "end"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, license string, dice double, start long, end long")
