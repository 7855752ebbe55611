"""Text counts against brute force, and the label model on made-up votes."""

from __future__ import annotations

import random
import re

import numpy as np

from corpuskit.llm.quality_rules import counts_of, fit_label_model, fit_rules, good_quality


def slow_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated)


def made_up_texts() -> list[str | None]:
    r = random.Random(4)
    some = lambda n: r.choice([" ", "\n", "\x0b "]).join(r.choice(["a", "B|", "é#", "日本", "\x1c", "the"]) for _ in range(n))
    return [None, "", " \n ", "\n\na\na\n a", *(some(r.randrange(40)) for _ in range(150))]


def test_counts_match_brute_force(spark):
    docs = spark.createDataFrame([(t,) for t in made_up_texts()], "text string")
    for row in docs.select("text", counts_of(docs["text"]).alias("c")).collect():
        assert tuple(row.c)[:5] == slow_counts(row.text), row.text


def test_label_model_finds_accuracies():
    r = np.random.default_rng(0)
    good = r.random(20_000) < 0.8
    right = np.array([0.95, 0.9, 0.85, 0.7])
    votes = np.where(r.random((20_000, 4)) < right, 1, -1) * np.where(good, 1, -1)[:, None]
    votes[r.random((20_000, 4)) < 0.3] = 0
    patterns, n = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, n.astype(float))
    assert np.abs(model.accuracy - right).max() < 0.04
    assert ((model.posterior(votes) >= 0.5) == good).mean() > 0.9


def test_empty_table(spark):
    counted = spark.createDataFrame([("a b",)], "text string").select(counts_of("text").alias("counts"))
    model = fit_rules(counted.limit(0))
    assert 0 <= counted.select(good_quality(counted["counts"], model)).first()[0] <= 1
