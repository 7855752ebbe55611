"""Suspect labels: scores worked out in small blocks against plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from corpuskit.operators import label_check
from corpuskit.operators.naive_bayes import Model


def test_scores_in_blocks_equal_a_model_of_all_other_files(spark, monkeypatch):
    """Invented files: words lean towards a class, one class has a single file, one file is blank."""
    monkeypatch.setattr(label_check, "BLOCK_TOKENS", 100)
    monkeypatch.setattr(label_check, "WORDS_AT_ONCE", 7)
    r = random.Random(1)
    files = {"alone": ("z", ["w1", "only"]), "blank": ("a", [])}
    for k in range(60):
        files[f"f{k}"] = ("abc"[k % 3], [f"w{r.randrange(12) + k % 3}" for _ in range(r.randrange(1, 25))] + [f"own{k}"])
    rows = [(path, c, " ".join(words).encode() or b" ") for path, (c, words) in files.items()]
    docs = spark.createDataFrame(rows, "path string, doc_class string, content binary")
    scores = label_check.leave_one_out_scores(Model(docs), docs)
    # Words meet their counts once for each block, never as a row for each word and class.
    assert "explode(CASE WHEN" not in scores._jdf.queryExecution().executedPlan().toString()
    got = {row.path: {s.doc_class: s.score for s in row.scores} for row in scores.collect()}
    assert got.keys() == files.keys()
    for path, (_, words) in files.items():
        others = [f for p, f in files.items() if p != path]
        counts = Counter((c, w) for c, ws in others for w in ws)
        vocabulary, tokens = {w for _, w in counts}, Counter(c for c, ws in others for _ in ws)
        expected = {
            c: math.log(n / len(others)) + sum(math.log((counts[c, w] + 1) / (tokens[c] + len(vocabulary))) for w in words if w in vocabulary)
            for c, n in Counter(c for c, _ in others).items()
        }
        assert got[path] == pytest.approx(expected)
