"""Find licence notices in texts, wherever they stand in a line.

Word pairs of short standard notices point to the stretches of a line where a
notice may stand; each stretch is as long as that notice. A multinomial
logistic regression over hashed words and word pairs names the licence family
of each stretch, or ``unknown``. It is trained on variations of the notices
against ordinary stretches of the corpus. A prediction only counts if the
stretch also holds most of the words and word pairs of a notice of that family,
among them one that no other family's notices have.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.scratch import Scratch
from streamlens.llm.shingles import mix, slices, text_bytes, word_hashes

#: Standard notices of each family; N stands for a version number.
NOTICES = {
    "AGPL": ["This work is licensed under the GNU Affero General Public License, version N", "Licensed under the AGPLv3",
             "SPDX-License-Identifier: AGPL-3.0-only", "SPDX-License-Identifier: AGPL-3.0-or-later"],
    "Apache": ["Licensed under the Apache License, Version N", "This project is released under the Apache License N",
               "SPDX-License-Identifier: Apache-2.0", "licensed under Apache-2.0", "and Apache-2.0", "or Apache-2.0"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Licensed under the BSD License", "Released under the N-Clause BSD License",
            "SPDX-License-Identifier: BSD-2-Clause", "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY": ["This work is licensed under a Creative Commons Attribution N International License", "Licensed under CC BY N",
              "Licensed under CC BY-SA N", "SPDX-License-Identifier: CC-BY-4.0", "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "CC-BY-NC": ["This work is licensed under a Creative Commons Attribution-NonCommercial N International License",
                 "Licensed under CC BY-NC N", "Licensed under CC BY-NC-SA N", "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "EPL": ["made available under the terms of the Eclipse Public License N", "Licensed under the Eclipse Public License N",
            "SPDX-License-Identifier: EPL-2.0"],
    "GPL": ["This work is licensed under the GNU General Public License, version N",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License",
            "Licensed under the GNU Lesser General Public License, version N", "Licensed under the GPLv2", "Licensed under the GPLv3",
            "SPDX-License-Identifier: GPL-2.0-only", "SPDX-License-Identifier: GPL-2.0-or-later",
            "SPDX-License-Identifier: GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "ISC": ["Licensed under the ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose",
            "SPDX-License-Identifier: ISC"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "The MIT License (MIT)", "licensed under MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "SPDX-License-Identifier: MIT"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v N", "Licensed under the Mozilla Public License N",
            "SPDX-License-Identifier: MPL-2.0"],
    "Reserved": ["All rights reserved", "All rights reserved.", "All rights reserved,", "All rights reserved;"],
    "Unlicense": ["This is free and unencumbered software released into the public domain", "Released under the Unlicense",
                  "SPDX-License-Identifier: Unlicense"],
}
UNKNOWN = "unknown"
BUCKETS = 1 << 14
#: Variations of each notice and paragraphs of the corpus that the model is fitted to.
VARIATIONS, CORPUS_PARAGRAPHS = 60, 3000
#: Share of a notice's terms that must be there; notices of up to so many words must be there whole.
LEAST_OVERLAP, WHOLE_WORDS = 0.6, 3
#: Words of a corpus paragraph that the model is fitted to, and lost or added words that a notice's places may shift by.
STRETCH_WORDS, SHIFT = 20, 3
#: One of so many examples is kept from the fit, to set the limit for ``unknown``.
HELD_OUT = 5


def _pairs(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1] * np.uint64(3) + words[1:]) if len(words) > 1 else words[:0]


def _terms(parts: list[str]) -> np.ndarray:
    """The distinct words and word pairs of some stretches of text."""
    words = [word_hashes(pa.array([part]))[0] for part in parts]
    return np.unique(np.concatenate([*words, *map(_pairs, words)]))


def _features(text: str) -> np.ndarray:
    return np.unique(_terms([text]) % np.uint64(BUCKETS)).astype(np.int64)


def _vary(notice: str, rng: random.Random, filler: list[str]) -> str:
    """The notice as it could stand in a text: other version, lost words, words around it."""
    text = re.sub(r"\bN\b", rng.choice(["1.0", "2", "2.0", "3", "3.0", "4.0"]), notice) + rng.choice(["", "."])
    words = [w for w in text.split() if rng.random() > 0.03]
    around = [rng.choice(filler) for _ in range(rng.choice([0, 0, 2, 6]))] if filler else []
    cut = rng.randint(0, len(around))
    text = " ".join(around[:cut] + words + around[cut:])
    return text.upper() if rng.random() < 0.1 else text


class Notice:
    """A standard notice: its terms, and the places of the terms that point to it."""

    def __init__(self, family: str, text: str):
        self.family, self.length = family, len(text.split())
        parts = re.split(r"\S*\bN\b\S*", text)
        self.terms = _terms(parts)
        words = word_hashes(pa.array([text]))[0]
        pairs = _pairs(words)
        self.by_pairs = bool(np.isin(pairs, self.terms).any())
        self.places = {int(h): i for i, h in enumerate(pairs if self.by_pairs else words) if h in self.terms}
        self.own_terms = self.terms
        self.least_terms = (1 if self.length <= WHOLE_WORDS else LEAST_OVERLAP) * len(self.terms)
        # So many of its pairs must be there even if all of its words are.
        self.least = max(int(np.ceil(self.least_terms - 1e-9)) - int(np.isin(np.unique(words), self.terms).sum()), 1)

    def stretches(self, words: np.ndarray, pairs: np.ndarray, line: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Bounds of each stretch of words that may be this notice, and of its part between known terms."""
        hashes = pairs if self.by_pairs else words
        at = np.flatnonzero(np.isin(hashes, np.fromiter(self.places, np.uint64)))
        if not len(at):
            return
        place = np.array([self.places[h] for h in hashes[at].tolist()])
        fresh = (np.diff(line[at]) != 0) | (np.diff(place) <= 0) | (np.abs(np.diff(at - place)) > SHIFT)
        first = np.flatnonzero(np.concatenate([[True], fresh]))
        last = np.append(first[1:], len(at)) - 1
        for i, k in zip(first.tolist(), last.tolist(), strict=True):
            if k - i + 1 >= self.least:
                low, high = np.searchsorted(line, line[at[i]]), np.searchsorted(line, line[at[i]], "right")
                yield (max(int(at[i] - place[i]), int(low)), min(int(at[k] - place[k]) + self.length, int(high)),
                       int(at[i]), int(at[k]) + 1 + self.by_pairs)


class LicenceModel:
    """Weights of the classifier, its limit for ``unknown``, and the notices."""

    def __init__(self, families: list[str], weights: np.ndarray, intercepts: np.ndarray, least_probability: float = 0.0):
        self.families, self.weights, self.intercepts = families, weights, intercepts
        self.least_probability = least_probability
        self.notices = [Notice(f, notice) for f, notices in NOTICES.items() for notice in notices]
        # What names the family: terms of a notice that the other families' notices lack.
        of_family = {f: np.concatenate([n.terms for n in self.notices if n.family == f]) for f in NOTICES}
        for notice in self.notices:
            notice.own_terms = np.setdiff1d(notice.terms, np.concatenate([x for f, x in of_family.items() if f != notice.family]))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        scores = self.weights[features].sum(axis=0) + self.intercepts
        scores = np.exp(scores - scores.max())
        return scores / scores.sum()

    def scan(self, text: pa.Array) -> Iterator[tuple[int, int, int, int, str, float]]:
        """Row, paragraph, start and end byte, family and probability of each notice."""
        data, bounds = text_bytes(text)
        words, of_row, places = word_hashes(text)
        if not len(words):
            return
        breaks = np.flatnonzero(data == 10)
        ends = np.union1d(breaks, bounds[1:])  # each paragraph ends at a line break or with its text
        line = np.searchsorted(ends, places, "right")  # a text can begin where the one before it ends
        pairs = np.append(_pairs(words), np.uint64(0))
        pairs[np.append(np.flatnonzero(np.diff(line)), len(words) - 1)] = 0  # a pair does not reach over the end of a paragraph
        found = []
        for notice in self.notices:
            for start, stop, *core in notice.stretches(words, pairs, line):
                own = np.unique(np.concatenate([words[start:stop], pairs[start:stop - 1]]))
                hits = int(np.isin(notice.terms, own).sum())
                if hits < notice.least_terms or not np.isin(notice.own_terms, own).any():
                    continue
                chances = self.probabilities(np.unique(own % np.uint64(BUCKETS)))
                best = int(chances.argmax())
                if self.families[best] == notice.family and chances[best] >= self.least_probability:
                    found.append((-hits, start, stop, *core, notice.family, float(chances[best])))
        taken, kept = np.zeros(len(words) + 1, dtype=bool), []
        for _, start, stop, first, last, family, chance in sorted(found):
            if not taken[first:last].any():
                taken[first:last] = True
                kept.append((first, last, start, stop, family, chance))
        for first, last, start, stop, family, chance in sorted(kept):
            while first > start and not taken[first - 1]:
                first -= 1
            while last < stop and not taken[last]:
                last += 1
            taken[first:last] = True
            row = int(np.searchsorted(of_row, first, "right")) - 1
            begin, end = int(places[first]), int(ends[line[first]])
            if last < len(words):
                end = min(end, int(places[last]))
            end = begin + len(bytes(data[begin:end]).rstrip(b" \t\n\v\f\r"))
            number = int(np.searchsorted(breaks, begin) - np.searchsorted(breaks, bounds[row]))
            yield row, number, begin - int(bounds[row]), end - int(bounds[row]), family, chance


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LicenceModel:
    """Fit the classifier to notices and a bounded sample of corpus paragraphs.

    Paragraphs of the sample that hold most of a notice are left out, so the
    corpus stands for ``unknown`` only.
    """
    spark, rng = docs.sparkSession, random.Random(5)
    rows = docs.select(F.col(text_col).alias("text"), F.xxhash64(F.lit("licence"), id_col).alias("pick")).where("length(text) > 0")
    share = min(1.0, CORPUS_PARAGRAPHS / 2 / max(rows.count(), 1))
    rows = rows.where(F.pmod("pick", F.lit(1 << 20)) < share * (1 << 20))
    lines = rows.select("pick", F.split("text", "\n").alias("lines")).select(F.expr(
        "substring(lines[cast(pmod(pick, size(lines)) as int)], 1, 2000)").alias("line")).limit(CORPUS_PARAGRAPHS).collect()
    known = re.compile(r"licen[sc]ed? |permission is hereby|redistribution and use|rights reserved", re.IGNORECASE)
    plain = sorted(r["line"] for r in lines if r["line"] and not known.search(r["line"]))
    filler = [w for line in plain[:200] for w in line.split()[:20]]
    talk = ["the license of this car has run out", "you need a licence to drive", "ask for permission before you copy the work",
            "this work was released last year", "the general public is welcome", "version 2.0 of the software is out",
            "all rights of the workers were respected", "the seats on the right are reserved"]
    families = [UNKNOWN, *sorted(NOTICES)]
    labelled = [(0, _stretch(t, rng)) for t in plain] + [(0, _vary(t, rng, filler)) for t in talk for _ in range(VARIATIONS)]
    labelled += [(families.index(f), _vary(n, rng, filler)) for f in sorted(NOTICES) for n in NOTICES[f] for _ in range(VARIATIONS)]
    examples = [(y, _features(t)) for y, t in labelled]
    held_out = examples[::HELD_OUT]
    del examples[::HELD_OUT]
    data = spark.createDataFrame([(float(y), Vectors.sparse(BUCKETS, [(int(i), 1.0) for i in x])) for y, x in examples], ["label", "features"]).coalesce(1)
    fitted = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=30, standardization=False).fit(data)
    weights = np.ascontiguousarray(fitted.coefficientMatrix.toArray().T.astype(np.float32))
    model = LicenceModel(families, weights, fitted.interceptVector.toArray().astype(np.float32))
    model.least_probability = _limit(model, held_out)
    return model


def _stretch(line: str, rng: random.Random) -> str:
    words = line.split()
    start = rng.randint(0, max(len(words) - STRETCH_WORDS, 0))
    return " ".join(words[start:start + STRETCH_WORDS])


def _limit(model: LicenceModel, held_out: list[tuple[int, np.ndarray]]) -> float:
    """The least probability of a family that tells held-out notices from other held-out text.

    It lies midway between what 99 % of the other text stays below and what 99 % of the notices reach.
    """
    chances = [(y, model.probabilities(x)) for y, x in held_out]
    other = [float(p[1:].max()) for y, p in chances if not y]
    notices = [float(p[y]) for y, p in chances if y]
    return float(np.quantile(other, 0.99) + np.quantile(notices, 0.01)) / 2


def _scan(model: LicenceModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                found = list(model.scan(part.column("text")))
                data, bounds = text_bytes(part.column("text"))
                rows = pa.array([x[0] for x in found], pa.int64())
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id").take(rows), "paragraph": pa.array([x[1] for x in found], pa.int64()),
                    "start": pa.array([x[2] for x in found], pa.int64()), "end": pa.array([x[3] for x in found], pa.int64()),
                    "family": pa.array([x[4] for x in found], pa.string()), "probability": pa.array([x[5] for x in found], pa.float64()),
                    "notice": pa.array([bytes(data[bounds[x[0]] + x[2]:bounds[x[0]] + x[3]]).decode() for x in found], pa.string())})
    return run


def licence_notices(docs: DataFrame, model: LicenceModel | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every licence notice in the whole texts of ``docs``.

    Returns ``(id_col, paragraph, start, end, family, probability, notice)``:
    the number of the paragraph from 0, and the notice's place in the text in
    UTF-8 bytes and its words. Paragraphs are lines; one line can hold several
    notices, each with its own row. Texts without a notice, null and empty ones included,
    have no row; repeated rows of ``docs`` are scanned one by one. Other
    columns are ignored.
    """
    model = model or train(docs, id_col, text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    with Scratch(docs.sparkSession, "licences") as scratch:
        return scratch.result(rows.mapInArrow(
            _scan(model), f"id {kind}, paragraph long, start long, end long, family string, probability double, notice string")
            .withColumnRenamed("id", id_col))
