"""Line counts, cuckoo filters and shared-line removal against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from corpuskit.llm import line_dedup
from corpuskit.llm.cuckoo import CuckooFilter
from corpuskit.llm.line_dedup import changed_counts, changed_filters, count_lines, drop_repeated_lines, no_filters


def slow_key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def slow_dedup(texts: list[str | None], min_docs: int) -> list[tuple[int, int, str]]:
    held = Counter(k for t in texts for k in {slow_key(x) for x in (t or "").split("\n")} - {""})
    out = []
    for t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if held[slow_key(x)] < min_docs]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def made_up_texts(seed: int) -> list[str | None]:
    """Lines invented for the test: shared and rare ones, with odd white space and characters."""
    r = random.Random(seed)
    shared = ["Menu", " menu\t", "É", "é", "\x1cmenu", " ", "a b", "日本", ""]
    line = lambda: r.choice(shared) if r.random() < 0.6 else f"line {r.randrange(16)}"
    return [None, "", "\n", "\n\n", "menu", *("\n".join(line() for _ in range(r.randrange(1, 9))) for _ in range(60))]


@pytest.mark.parametrize("room", [32 << 20, 100, -1])
def test_matches_brute_force(spark, monkeypatch, room):
    monkeypatch.setattr(line_dedup, "FILTER_BYTES", room)
    texts = made_up_texts(1)
    docs = spark.createDataFrame([(k, t, "x", k) for k, t in enumerate(texts)], "doc_id int, text string, row string, line int")
    counts = count_lines(docs)
    filters = changed_filters(no_filters(counts), counts.limit(0), counts)
    result = drop_repeated_lines(docs, counts, filters)
    assert result.columns == [*docs.columns, "kept"]
    got = [tuple(r.kept) for r in sorted(result.collect(), key=lambda r: r.doc_id)]
    assert got == slow_dedup(texts, 10)


def test_deletion_undoes_addition(spark):
    table = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    old, new = table(made_up_texts(1)), table(made_up_texts(2))
    nothing = old.limit(0)
    counts = count_lines(old).cache()
    filters = changed_filters(no_filters(counts), counts.limit(0), counts).cache()
    more = changed_counts(counts, new, nothing).cache()
    grown = changed_filters(filters, counts, more).cache()
    back = changed_counts(more, nothing, new)
    undone = changed_filters(grown, more, back)
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(more) == rows(count_lines(old.union(new))) != rows(counts)
    assert rows(back) == rows(counts)
    held = lambda tables: sorted(x for x in np.frombuffer(b"".join(tables), np.uint16) if x)
    tags = lambda df: {shard: held(tables) for shard, tables in df.collect() if held(tables)}
    assert tags(undone) == tags(filters) != tags(grown)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a\nb")] * 12 + [(1, "b\nc")], "doc_id int, text string")
    counts = count_lines(docs)
    filters = changed_filters(no_filters(counts), counts.limit(0), counts)
    got = Counter(r.kept.text for r in drop_repeated_lines(docs, counts, filters).collect())
    assert got == {"": 12, "c": 1}
    assert drop_repeated_lines(docs.limit(0), counts, filters).count() == 0
    assert count_lines(docs.limit(0)).count() == 0


def test_filter_holds_and_releases():
    r = np.random.default_rng(2)
    hashes = r.integers(0, 1 << 64, 6000, dtype=np.uint64)
    f = CuckooFilter()
    f.add(hashes[:100])
    f.add(hashes[100:4000])
    assert f.contains(hashes[:4000]).all() and f.contains(hashes[4000:]).mean() < 0.01
    f.remove(hashes[:2000])
    f = CuckooFilter(f.to_bytes())
    assert f.contains(hashes[2000:4000]).all() and f.contains(hashes[:2000]).mean() < 0.01
