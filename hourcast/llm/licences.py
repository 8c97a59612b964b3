"""Licence notices in documents: a classifier of paragraphs, confirmed by known wordings.

A paragraph is a line.  Its runs of one to three words are hashed into a sparse vector, and a
multinomial logistic regression names the family, ``unknown`` for a licence without one, or finds no notice.  It is
trained on the known wordings, varied in ways that notices vary in practice, against
other legal wording and ordinary paragraphs.  A temperature fitted on variants that training
left out makes its probabilities honest.  A prediction counts only if the paragraph also
shares enough of its words with a wording of that family; a notice that doesn't is
reported as ``unknown``, if it says what every notice says.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hourcast.llm.wordhash import Words, hash_shingles, hash_words

#: Usual short notices of each family.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
               "This project is released under the Apache 2.0 license.", "SPDX-License-Identifier: Apache-2.0"],
    "mit": ["Released under the MIT License.", "MIT License", "This software is distributed under the terms of the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
            "SPDX-License-Identifier: MIT"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
            "Distributed under the GPL, version 2 or later.", "Licensed under the GPL.", "GNU General Public License", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "lgpl": ["This library is licensed under the GNU Lesser General Public License, version 2.1.",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
             "Distributed under the LGPL, version 3 or later.", "Licensed under the LGPL.", "GNU Lesser General Public License", "SPDX-License-Identifier: LGPL-2.1-or-later"],
    "agpl": ["This work is licensed under the GNU Affero General Public License, version 3.",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License.",
             "Distributed under the AGPL, version 3.", "Licensed under the AGPL.", "GNU Affero General Public License", "SPDX-License-Identifier: AGPL-3.0-only"],
    "bsd": ["Released under the BSD 3-Clause License.", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted.", "SPDX-License-Identifier: BSD-3-Clause"],
    "isc": ["Released under the ISC License.", "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "creative-commons": ["Licensed under CC BY-NC 4.0.", "Text is available under CC BY-SA 3.0.",
                         "This work is licensed under a Creative Commons Attribution 4.0 International License.", "SPDX-License-Identifier: CC-BY-4.0"],
    "public-domain": ["This is free and unencumbered software released into the public domain.", "Released under the Unlicense.",
                      "Dedicated to the public domain under CC0 1.0 Universal.", "SPDX-License-Identifier: CC0-1.0"],
    "mozilla": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Released under the MPL 2.0 license.", "SPDX-License-Identifier: MPL-2.0"],
    "eclipse": ["This program is made available under the terms of the Eclipse Public License 2.0.", "Released under the EPL 2.0 license.", "Eclipse Public License", "SPDX-License-Identifier: EPL-2.0"],
    "eupl": ["Licensed under the European Union Public Licence, version 1.2.", "Released under the terms of the EUPL 1.2 license.", "SPDX-License-Identifier: EUPL-1.2"],
    "boost": ["Distributed under the Boost Software License, Version 1.0.", "SPDX-License-Identifier: BSL-1.0"],
}
#: Notices of licences that have no family here; the names in them are examples.
UNLISTED = ["Licensed under our own commercial license.", "Distributed under the license of the vendor, version 4.", "Released under the terms of the Northwind license 1.1.",
            "This software is licensed under the Sample Source License, version 3.", "Made available under the terms of the Research Data Licence.",
            "Use of this file is subject to the terms of the Acme license agreement.", "SPDX-License-Identifier: LicenseRef-Example", "Licensed under the Quokka Public License 2.0."]
#: What a notice of any licence says at least; all words of one of these must occur.
ANY_NOTICE = ["licensed under license", "licensed under licence", "released under license", "released under licence", "distributed under license", "distributed under licence",
              "available under license", "available under licence", "subject to terms license", "subject to terms licence", "spdx license identifier"]
#: Legal and everyday wording that is no notice.
OTHER = ["All rights reserved.", "Please read the terms of use before you continue.", "He lost his driving license in version two of the story.",
         "This file may not be copied without permission.", "The software is free of charge for students.", "The work was released in the spring.",
         "You may use this under the conditions that the owner sets.", "The MIT campus released a study on software.", "A new version of the program is available under the menu.",
         "Her fishing licence was released to the public last year.", "The bar is subject to the terms of its liquor license.", "The bank was licensed in the spring and works under a new name."]
#: Result for notices of licences without a family of their own.
UNKNOWN = "unknown"
BITS = 16
SEED = 11
VARIANTS = 30
#: Ordinary paragraphs that the classifier learns from, at most.
ORDINARY = 2000
MIN_PROBABILITY = 0.5
#: Share of a wording's distinct words that a paragraph must have, both by number and
#: with more weight for words that few families use.
MIN_OVERLAP = 0.6


class LicenceModel(NamedTuple):
    families: list[str]
    weights: np.ndarray
    temperature: float
    templates: list[tuple[int, np.ndarray, np.ndarray]]
    any_notice: list[np.ndarray]


def _normal(texts: list[str]) -> pa.Array:
    """Lower case, with everything but letters, digits and dots within numbers as blanks."""
    table = {i: " " for i in range(128) if not chr(i).isalnum() and chr(i) != "."}
    return pa.array([t.lower().translate(table).replace(". ", " ").rstrip(". ") for t in texts], pa.string())


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Number of the text and slot in the weights for all runs of one to three words."""
    owners, slots = [], []
    for n in (1, 2, 3):
        runs = words if n == 1 else hash_shingles(words, n)
        owners.append(np.repeat(np.arange(len(runs.ends)), np.diff(runs.ends, prepend=0)))
        slots.append((runs.hashes >> np.uint64(64 - BITS)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(slots)


def _logits(words: Words, weights: np.ndarray) -> np.ndarray:
    """Mean weight of a text's runs, scaled with the root of their number, and a constant."""
    owner, slot = _features(words)
    n = np.maximum(np.bincount(owner, minlength=len(words.ends)), 1)
    return np.column_stack([np.bincount(owner, w[slot], len(words.ends)) for w in weights[:, :-1]]) / np.sqrt(n)[:, None] + weights[:, -1]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _vary(notice: str, filler: list[str], rng: np.random.Generator) -> str:
    """The notice with words lost and others around it, as it stands in real files."""
    words = [w for w in notice.split() if rng.random() > 0.08]
    around = [" ".join(rng.choice(filler, rng.integers(0, 6))) for _ in range(2)] if filler else ["", ""]
    return f"{around[0]} {' '.join(words)} {around[1]}".strip()


def train_licences(ordinary: list[str]) -> LicenceModel:
    """Fit the classifier; ``ordinary`` are paragraphs without notices, to tell them from."""
    rng = np.random.default_rng(SEED)
    families = [*NOTICES, UNKNOWN]  # the class after these is ordinary text
    filler = [w for p in ordinary for w in p.split()[:20]][:5000]
    texts, labels = list(ordinary), [len(families)] * len(ordinary)
    for k, notices in enumerate([*NOTICES.values(), UNLISTED, OTHER]):
        for notice in notices:
            texts += [notice, *(_vary(notice, filler, rng) for _ in range(VARIANTS))]
            labels += [k] * (VARIANTS + 1)
    y, held = np.array(labels), rng.random(len(texts)) < 0.25
    classes = len(families) + 1
    target = np.eye(classes)[y]
    share = (1 / np.maximum(np.bincount(y, minlength=classes), 1))[y] / classes
    words = hash_words(_normal(texts))
    owner, slot = _features(words)
    root = np.sqrt(np.maximum(np.bincount(owner, minlength=len(texts)), 1))
    weights = np.zeros((classes, (1 << BITS) + 1))
    for _ in range(150):
        error = (_softmax(_logits(words, weights)) - target) * (share * ~held)[:, None]
        for k in range(classes):
            weights[k, :-1] -= 40 * (np.bincount(slot, (error[:, k] / root)[owner], 1 << BITS) + 1e-6 * weights[k, :-1])
        weights[:, -1] -= error.sum(axis=0)
    logits = _logits(words, weights)[held]
    loss = {t: -np.log(_softmax(logits / t)[np.arange(held.sum()), y[held]] + 1e-12).mean() for t in np.geomspace(0.2, 5, 30)}
    used = [np.unique(hash_words(_normal([" ".join(notices)])).hashes) for notices in [*NOTICES.values(), UNLISTED, OTHER]]
    templates = []
    for k, notice in ((k, n) for k, notices in enumerate(NOTICES.values()) for n in notices):
        own = np.unique(hash_words(_normal([notice])).hashes)
        rare = np.log((len(used) + 1) / sum(np.isin(own, u) for u in used))
        templates.append((k, own, rare / rare.sum()))
    return LicenceModel(families, weights.astype(np.float32), min(loss, key=loss.get), templates,
                        [np.unique(hash_words(_normal([notice])).hashes) for notice in ANY_NOTICE])


def classify_paragraphs(paragraphs: list[str], model: LicenceModel) -> list[tuple[int, str, float, float]]:
    """``(paragraph, family, probability, overlap)`` of the paragraphs that hold a notice."""
    words = hash_words(_normal(paragraphs))
    if not len(words.hashes):
        return []
    chances = _softmax(_logits(words, model.weights) / model.temperature)
    notice = 1 - chances[:, -1]
    best = chances[:, :-1].argmax(axis=1)
    found = []
    for i in np.flatnonzero(notice >= MIN_PROBABILITY):
        own = words.hashes[words.ends[i - 1] if i else 0:words.ends[i]]
        overlap = max((min(share[shared := np.isin(wording, own)].sum(), shared.mean()) for k, wording, share in model.templates if k == best[i]), default=0.0)
        if overlap >= MIN_OVERLAP and chances[i, best[i]] >= MIN_PROBABILITY:
            found.append((int(i), model.families[best[i]], float(chances[i, best[i]]), float(overlap)))
        elif any(np.isin(wording, own).all() for wording in model.any_notice):
            found.append((int(i), UNKNOWN, float(notice[i]), 1.0))
    return found


def _windows(text: str, size: int = 40, step: int = 30) -> Iterator[tuple[int, str]]:
    """Lines of a text with their numbers; long lines in overlapping windows of words, so that a notice isn't drowned."""
    for number, line in enumerate(text.split("\n")):
        words = line.split()
        for first in range(0, max(len(words) - size, 0) + step if len(words) > size else 1, step):
            if words:
                yield number, " ".join(words[first:first + size])


def scan_licences(documents: DataFrame, *, text: str = "text", ordinary: int = ORDINARY) -> DataFrame:
    """One row per notice: ``doc_id``, ``line`` (from 0), ``family``, ``probability``, ``overlap`` and ``notice``.

    Of the windows of a line that show the same family the likeliest counts.  All
    lines of all texts are classified; null texts have none.  Only the
    training uses a bounded number of paragraphs, ``ordinary``, chosen by hash over all documents.
    """
    line = F.substring(F.substring_index(text, "\n", 1), 1, 400)
    lines = documents.select(line.alias("line"), F.xxhash64(line).alias("key")).filter(
        ~F.lower("line").rlike("licen[cs]e|copyright|permission|\\bcc by\\b") & (F.length("line") > 20))
    # one line for each value of a hash, so that neither copies nor the order of the files matter
    sample = lines.groupBy(F.pmod("key", F.lit(ordinary)).alias("slot")).agg(F.min(F.struct("key", "line"))["line"])
    model = documents.sparkSession.sparkContext.broadcast(train_licences(sorted(r[1] for r in sample.collect())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                windows = [(d, n, w) for d, t in enumerate(part["text"].to_pylist()) for n, w in _windows(t or "")]
                best: dict[tuple[int, int, str], tuple[float, float, str]] = {}
                for i, family, chance, overlap in classify_paragraphs([w for _, _, w in windows], model.value):
                    d, n, w = windows[i]
                    best[d, n, family] = max(best.get((d, n, family), (0.0, 0.0, "")), (chance, overlap, w))
                if best:
                    owner, number, family = zip(*best)
                    chance, overlap, notice = zip(*best.values())
                    yield pa.record_batch({"doc_id": part["doc_id"].take(pa.array(owner)), "line": pa.array(number, pa.int32()), "family": pa.array(family),
                                           "probability": pa.array(chance), "overlap": pa.array(overlap), "notice": pa.array(notice)})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col(text).alias("text")).mapInArrow(
        run, f"doc_id {id_type}, line int, family string, probability double, overlap double, notice string")
