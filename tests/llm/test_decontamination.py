"""Benchmark matches against a brute-force search over windows."""

from __future__ import annotations

import random
import re
import time

import pytest

from corpuskit.llm import decontamination
from corpuskit.llm.decontamination import drop_contaminated, with_matches

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def slow_words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow_match(text: str | None, items: list[tuple]) -> tuple[int, int, list[str]]:
    words, hit, names = slow_words(text), set(), set()
    for name, item in items:
        own = slow_words(item)
        size = min(13, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                names |= {str(name)} - {"None"}
    return len(words), len(hit), sorted(names)


def made_up_tables() -> tuple[list[tuple], list[tuple]]:
    """Items and documents invented for the test; few distinct words make many partial matches."""
    r = random.Random(3)
    vocabulary = ["aa", "B", "çé", "7", "it's", "x\x00y", "日本"]
    some = lambda n: r.choice([" ", ", ", "\n--"]).join(r.choice(vocabulary) for _ in range(n))
    items = [(i, some(n)) for i, n in enumerate([3, 12, 13, 14, 20, 26, 27, 60, 4])]
    items += [(90, None), (91, ""), (92, "?!"), (None, some(15)), (1, some(14)), (0, items[0][1])]
    docs = [(i, some(r.randrange(60))) for i in range(60)]
    for i in range(60, 160):
        own = WORD.findall((r.choice(items)[1] or "z"))
        cut = r.randrange(len(own) + 1) if own else 0
        docs.append((i, f"{some(r.randrange(200))} {' '.join(own[:cut]).upper() if i % 2 else ' '.join(own[-cut:])} {some(3)}"))
    return items, [*docs, (160, None), (161, ""), (162, "...")]


@pytest.mark.parametrize(("words_at_once", "part_words"), [(1_000_000, 100_000), (1_000_000, 20), (90, 30)])
def test_matches_brute_force(spark, monkeypatch, words_at_once, part_words):
    monkeypatch.setattr(decontamination, "WORDS_AT_ONCE", words_at_once)
    monkeypatch.setattr(decontamination, "PART_WORDS", part_words)
    items, docs = made_up_tables()
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = with_matches(table, benchmark, "m").collect()
    assert len(got) == len(docs)
    for row in got:
        assert (row.m.n_words, row.m.n_hit, row.m["items"]) == slow_match(row.text, items), row.text
        assert sum(len(slow_words(row.text[s.start : s.end])) for s in row.m.spans) == row.m.n_hit


def test_filter_keeps_columns_and_clean_rows(spark):
    item = " ".join(f"w{i}" for i in range(15))
    rows = [(1, item, "m"), (2, item + " z" * 300, "m"), (3, None, "m"), (None, "clean", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, matches string")
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {2, 3, None}
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 4
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0


def test_blocks_hold_bounded_shares_of_the_items(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "WORDS_AT_ONCE", 100)
    monkeypatch.setattr(decontamination, "PART_WORDS", 40)
    rows = [(k, " ".join(f"w{k}x{i}" for i in range(n))) for k, n in enumerate([500, *[10] * 30])]
    blocks = list(decontamination.item_blocks(spark.createDataFrame(rows, "item_id bigint, text string"), 13))
    assert max(sum(len(part.split()) for _, part in b) for b in blocks) < 100 + 40
    assert {int(name) for b in blocks for name, _ in b} == set(range(31))


def test_repetitive_texts_take_linear_time():
    items = decontamination.Items([("a", [b"x"] * 20_000)], 13)
    start = time.perf_counter()
    assert items.search([b"x"] * 200_000) == ([[0, 200_000]], {"a"})
    assert time.perf_counter() - start < 10
