"""Find licence notices with a trained paragraph classifier, confirmed against known wording.

Logistic regression over the word n-grams of a passage names the licence family or "unknown".
It learns from the notices below, from altered copies of them, and from sentences that only sound
alike; its confidence is calibrated on copies it has not learned from.  A prediction counts only if
the passage also holds most of one of that family's notices.

Passages are found by the word pairs of all notices, in running text or wrapped over lines.  One that
holds too few pairs of every notice cannot hold most of any, so no other filter is needed.
"""

from __future__ import annotations

import functools
import random
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import text_of
from tessera.sources.readers import read_source

# Usual notices of each licence family: short statements, file headers, and first paragraphs of full texts.
NOTICES = {
    "agpl": [
        "This program is licensed under the GNU Affero General Public License, version 3.", "Released under the AGPL-3.0.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.", "Distributed under the Apache 2.0 license.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    ],
    "bsd": [
        "Use of this source code is governed by a BSD-style license.", "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    ],
    "cc0": [
        "To the extent possible under law, the author has waived all copyright (CC0 1.0).", "Dedicated to the public domain under CC0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Except where otherwise noted, content on this site is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License; additional terms may apply.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.", "Released under the GPL-3.0.",
        "Licensed under the GNU GPL version 2 or later.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007. Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.",
    ],
    "isc": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.", "Released under the LGPL-2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ],
    "mit": [
        "Released under the MIT License.", "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "mpl": [
        "This file is subject to the terms of the Mozilla Public License, version 2.0.", "Released under the MPL 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "proprietary": ["All rights reserved.", "Unauthorized copying of this file is strictly prohibited."],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
}
# SPDX identifiers, as they stand after "SPDX-License-Identifier:" in source files.
SPDX_IDS = {
    "agpl": ["AGPL-3.0-only", "AGPL-3.0-or-later"], "apache": ["Apache-2.0"], "bsd": ["BSD-2-Clause", "BSD-3-Clause"], "cc0": ["CC0-1.0"],
    "cc-by": ["CC-BY-4.0"], "cc-by-nc": ["CC-BY-NC-4.0"], "cc-by-sa": ["CC-BY-SA-4.0"], "gpl": ["GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later"],
    "isc": ["ISC"], "lgpl": ["LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-or-later"], "mit": ["MIT"], "mpl": ["MPL-2.0"], "unlicense": ["Unlicense"],
}
for _family, _ids in SPDX_IDS.items():
    NOTICES[_family] += [f"SPDX-License-Identifier: {i}" for i in _ids]
# Sentences that share words with the notices and license nothing.
LOOK_ALIKES = [
    "He got his driving license in May.", "The license plate was stolen.", "She studied at MIT and left after a year.",
    "The Apache helicopter landed.", "Version 2.0 was released under pressure.", "The general public was not admitted.",
    "Human rights and civil rights.", "All seats are reserved.", "This work is hard.", "A copyright dispute went to court.",
    "The library lent this file to any person.", "The author has free copies of the software.", "Use of the source is subject to terms.",
    "SPDX-License-Identifier: NONE", "SPDX-License-Identifier: LicenseRef-Other", "Permission is hereby granted to enter the building.",
    "You may obtain a copy of the book at the desk.", "The text is available under the counter; additional charges may apply.",
]
GAP = 6  # words that may stand between two word pairs of a notice
UNKNOWN = "unknown"
SPELLING = {"licence": "license", "licenced": "licensed"}
TOKEN = re.compile(r"[^\W_]+(?:\.\d+)?")


def words_of(text: str) -> list[str]:
    return [SPELLING.get(w, w) for w in TOKEN.findall(text.lower())]


def grams(words: Sequence[str]) -> set[str]:
    """Single words, word pairs and word triples."""
    return {" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}


@dataclass(frozen=True)
class NoticeClassifier:
    """Weights per n-gram and family, a temperature, and the notices to compare with."""

    families: list[str]
    columns: dict[str, int]
    weights: np.ndarray
    temperature: float

    def classify(self, held: set[str]) -> tuple[str, float]:
        """The likeliest family for a passage's n-grams, and its probability."""
        rows = [self.columns[g] for g in held if g in self.columns]
        logits = (self.weights[rows].sum(axis=0) + self.weights[-1]) / self.temperature
        odds = np.exp(logits - logits.max())
        best = int(odds.argmax())
        return self.families[best], float(odds[best] / odds.sum())


def fit_classifier(copies: int = 9, rounds: int = 300, decay: float = 1e-3, seed: int = 5) -> NoticeClassifier:
    """Train on altered copies of the notices: words lost, other words around them.

    A third of the copies is held back, and the temperature that makes their probabilities most
    truthful is kept.
    """
    drawn = random.Random(seed)
    families = [*NOTICES, UNKNOWN]
    filler = words_of(" ".join(LOOK_ALIKES))
    examples = []
    for k, family in enumerate(families):
        for notice in NOTICES.get(family, LOOK_ALIKES):
            words = words_of(notice)
            for c in range(copies):
                kept = [w for w in words if c == 0 or drawn.random() > 0.08]
                around = drawn.choices(filler, k=drawn.randrange(8)) if c else []
                cut = drawn.randrange(len(around) + 1)
                examples.append((grams(around[:cut] + kept + around[cut:]), k, c % 3 == 2))
    vocabulary = sorted(set().union(*(g for g, _, held in examples if not held)))
    columns = {g: i for i, g in enumerate(vocabulary)}
    x = np.zeros((len(examples), len(vocabulary) + 1))
    x[:, -1] = 1
    for row, (held, _, _) in zip(x, examples):
        row[[columns[g] for g in held if g in columns]] = 1
    y = np.eye(len(families))[[k for _, k, _ in examples]]
    back = np.array([held for _, _, held in examples])

    def chances(logits: np.ndarray) -> np.ndarray:
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    weights = np.zeros((x.shape[1], len(families)))
    learn, target = x[~back], y[~back]
    for _ in range(rounds):
        slope = learn.T @ (chances(learn @ weights) - target) / len(learn) + decay * weights
        weights -= 0.5 * slope
    loss = lambda t: -np.log((chances(x[back] @ weights / t) * y[back]).sum(axis=1) + 1e-12).mean()
    return NoticeClassifier(families, columns, weights, min(np.geomspace(0.05, 5, 40), key=loss))


@functools.cache
def classifier() -> NoticeClassifier:
    """The trained classifier, fitted once per process and always the same."""
    return fit_classifier()


class NoticeFinder:
    """Finds passages that may hold notices, and confirms what the classifier makes of them."""

    def __init__(self, model: NoticeClassifier, min_probability: float, min_found: float) -> None:
        self.model, self.min_probability, self.min_found = model, min_probability, min_found
        self.notices = [(family, words_of(notice)) for family, every in NOTICES.items() for notice in every]
        self.grams = [grams(words) for _, words in self.notices]
        self.follows: dict[str, set[str]] = {}
        self.holders: dict[tuple[str, str], set[int]] = {}
        for k, (_, words) in enumerate(self.notices):
            for pair in zip(words, words[1:]):
                self.follows.setdefault(pair[0], set()).add(pair[1])
                self.holders.setdefault(pair, set()).add(k)
        # With p of its pairs a passage holds at most p - 1 of a notice's triples, and its words.
        self.least_pairs = [(min_found * len(g) - len(set(words)) + 1) / 2 for g, (_, words) in zip(self.grams, self.notices)]

    def passages(self, text: str) -> Iterator[list[tuple[int, str]]]:
        """Runs of words, each with its line, that hold word pairs of notices at short distances."""
        run: list[tuple[int, str]] = []
        since: list[tuple[int, str]] = []
        before, nothing = (0, ""), frozenset()
        for number, line in enumerate(text.split("\n")):
            for word in words_of(line):
                now = number, word
                if word in self.follows.get(before[1], nothing):
                    run += [*since, now] if run else [before, now]
                    since = []
                elif run:
                    since.append(now)
                    if len(since) > GAP:
                        yield run
                        run, since = [], []
                before = now
        if run:
            yield run

    def judge(self, words: list[str]) -> tuple[str, float, float] | None:
        """The confirmed family of a passage, its probability, and how much of its notice is there."""
        pairs = Counter(k for pair in set(zip(words, words[1:])) for k in self.holders.get(pair, ()))
        near = [k for k, n in pairs.items() if n >= self.least_pairs[k]]
        if not near:
            return None
        held = grams(words)
        found = {k: len(held & self.grams[k]) / len(self.grams[k]) for k in near}
        if max(found.values()) < self.min_found:
            return None
        family, chance = self.model.classify(held)
        share = max((f for k, f in found.items() if self.notices[k][0] == family), default=0.0)
        return (family, chance, share) if chance >= self.min_probability and share >= self.min_found else None

    def scan(self, text: str) -> list[tuple[int, str, float, float]]:
        """The confirmed notices of a text: line number, family, probability, share of the notice.

        Lines that are notices by themselves count one by one, others as the wrapped notice they make up.
        """
        hits = []
        for run in self.passages(text):
            lines: dict[int, list[str]] = {}
            for number, word in run:
                lines.setdefault(number, []).append(word)
            whole = self.judge([word for _, word in run])
            single = [(n, *found) for n, words in lines.items() if len(lines) > 1 and (found := self.judge(words))]
            if len({family for _, family, *_ in single}) > 1 or (single and not whole):
                hits += single
            elif whole:
                hits.append((run[0][0], *whole))
        return hits


def scan_licenses(docs: DataFrame, min_probability: float = 0.5, min_found: float = 0.6) -> DataFrame:
    """List the licence notices of every document.

    Returns ``doc_id`` and ``notices``, in text order: first ``line``, ``family``, ``probability`` and
    ``found``, the share of a known notice's n-grams that the passage holds.  Documents without
    a notice, NULL and empty texts included, have an empty list.
    """

    finder = NoticeFinder(classifier(), min_probability, min_found)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "notices": [
                    [dict(zip(("line", "family", "probability", "found"), hit)) for hit in finder.scan(t)]
                    for t in batch["text"]
                ],
            })

    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInPandas(
        run, "doc_id long, notices array<struct<line:int,family:string,probability:double,found:double>>"
    )


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence families found in every document, with the most certain notice's figures."""
    scanned = scan_licenses(read_source(spark, source_dir, "documents"))
    surest = F.array_max(F.transform("notices", lambda n: F.struct(n["probability"], n["found"], n["family"])))
    return scanned.select(
        "doc_id",
        surest["family"].alias("license"),
        surest["probability"].alias("probability"),
        surest["found"].alias("notice_found"),
        F.size("notices").cast("long").alias("n_notices"),
        F.array_sort(F.array_distinct(F.transform("notices", lambda n: n["family"]))).alias("licenses"),
    )
