"""Keywords of files against counts in plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import brute
import pytest
from helpers import pandas_rows, rows_of

from streamlens.plans import word_tables


@pytest.mark.parametrize("which, k", [("odd", 10), ("odd", 1), ("sf001", 10)])
def test_keywords_match_counts(spark, request, which, k):
    folder = request.getfixturevalue(which)
    counts = defaultdict(Counter)
    for r in pandas_rows(spark, folder, "text_lines"):
        counts[r["file"]].update(t for t in brute.tokens(r["line"]) if t)
    files = Counter(word for words in counts.values() for word in words)
    want = {}
    for file, words in counts.items():
        scores = {word: n * math.log((len(counts) + 1) / (files[word] + 0.5)) for word, n in words.items()}
        for rank, word in enumerate(sorted(words, key=lambda w: (-scores[w], w.encode()))[:k], 1):
            want[file, rank] = (word, words[word], files[word], scores[word])
    got = rows_of(word_tables.file_keywords(spark, folder, k))
    assert len(got) == len(want)
    for r in got:
        word, n, spread, score = want[r["file"], r["rank"]]
        assert (r["word"], r["occurrences"], r["files"]) == (word, n, spread) and math.isclose(r["score"], score)
