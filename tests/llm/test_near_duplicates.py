"""Fingerprints, the Gray-order index and groups against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from corpuskit.llm.gray_index import GrayTree, gray_rank
from corpuskit.llm.near_duplicates import fingerprint, keep_one_per_group, near_duplicate_groups

SCHEMA = "doc_id bigint, text string, fp string, member int"


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def texts() -> list[str | None]:
    """Invented texts: edits of a few bases, odd white space, nulls and empties."""
    r = random.Random(5)
    words = ["Ab", "cé", "de\x1c", "F", "日本", "x y", "g,h", "ii"]
    bases = [[r.choice(words) for _ in range(n)] for n in (1, 2, 3, 40, 400, 400)]
    out: list[str | None] = [None, "", " \t\n", None]
    for _ in range(120):
        t = list(r.choice(bases))
        t[r.randrange(len(t))] = r.choice(words)
        out.append(r.choice([" ", "\n", "\t\x0b"]).join(t))
    return out


def test_fingerprint_of_odd_texts():
    for t in texts():
        assert fingerprint((t or "").encode()) % (1 << 64) == slow_fingerprint(t)


def test_tree_finds_every_close_pair():
    r = np.random.default_rng(1)
    centres = r.integers(0, 1 << 64, 40, dtype=np.uint64)
    flips = np.uint64(1) << r.integers(0, 64, (3000, 3)).astype(np.uint64)
    codes = np.unique(centres[r.integers(0, 40, 3000)] ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2])
    codes = codes[np.argsort(gray_rank(codes))]
    q, found = GrayTree(codes, codes).search(codes, 2)
    expected = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 2
    assert len(q) == expected.sum() and expected[q, found].all()


def slow_components(rows: list[tuple]) -> list[int]:
    prints = [slow_fingerprint(t) for _, t, *_ in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                a, b = group[i], group[j]
                group = [a if g == b else g for g in group]
    return [min(rows[j][0] for j in range(len(rows)) if group[j] == g) for g in group]


def test_groups_match_brute_force(spark):
    rows = [(i * 7 % 997, t, "extra", i) for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r.row_key.doc_id: r.keeper.doc_id for r in near_duplicate_groups(docs).collect()}
    expected = dict(zip([r[0] for r in rows], slow_components(rows), strict=True))
    assert got == expected
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(3, "a b c d", "x", 1), (3, "a b c d", "x", 1), (None, "a b c d", "x", 1), (None, "q r s t u", "y", 2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted((r.doc_id or -1, r.text) for r in keep_one_per_group(docs).collect()) == [(-1, "q r s t u"), (3, "a b c d")]
    assert near_duplicate_groups(docs).count() == 4
    assert keep_one_per_group(docs.limit(0)).count() == 0
