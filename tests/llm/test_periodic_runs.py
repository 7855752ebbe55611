"""Runs and collapsed texts against a search over every period."""

from __future__ import annotations

import random

import pytest

from corpuskit.llm.periodic_runs import collapse_runs


def slow_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by comparing all words a period apart."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(24, 3 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted((start, length, q) for (start, length), q in found.items())


def slow_collapse(words: list[str]) -> str:
    drop = {k for start, length, q in slow_runs(words) for k in range(start + q, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in drop)


def made_up_words(r: random.Random) -> list[str]:
    """Random words mixed with stretches that repeat a few to many times."""
    letters, words = ["é", "B", "b", "日本", "x.", "y"][: r.choice([1, 2, 6])], []
    size = r.choice([0, 23, 24, 40, 200, 600])
    while len(words) < size:
        part = [r.choice(letters) for _ in range(r.randrange(1, r.choice([5, 90])))]
        words += (part * 9)[: r.randrange(1, 9 * len(part))]
    return words[:size]


@pytest.mark.parametrize("tile_words", [64, 1 << 16])
def test_runs_equal_brute_force(spark, tile_words):
    r = random.Random(tile_words)
    texts = [made_up_words(r) for _ in range(150)]
    rows = [(k % 140, r.choice([" ", "\n", "\t \x0b"]).join(words), k, "own") for k, words in enumerate(texts)]
    rows += [rows[7], (None, "a " * 30, 900, None), (901, None, 901, None), (902, " \n", 902, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, doc int, runs string").repartition(4)
    got = [(w.doc_id, w.text, w.doc, [tuple(x) for x in w.runs], w.collapsed) for w in collapse_runs(docs, tile_words).collect()]
    expected = [(i, t, k, slow_runs((t or "").split()), slow_collapse((t or "").split())) for i, t, k, _ in rows]
    assert sum(len(e[3]) for e in expected) > 50
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_long_text_over_many_tiles(spark):
    r = random.Random(1)
    part = [str(r.randrange(10**9)) for _ in range(40_000)]
    words = ["start", *part * 4, "middle", *["again", "and"] * 50_000, "end"]
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id bigint, text string")
    found = collapse_runs(docs).first()
    assert [tuple(x) for x in found.runs] == [(1, 160_000, 40_000), (160_002, 100_000, 2)]
    assert found.collapsed == " ".join(["start", *part, "middle", "again", "and", "end"])


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
