"""Packing into containers of a target size: an exact round trip."""

from __future__ import annotations

import hashlib
from collections import Counter

from conftest import tables
from corpuskit.plans import packing as K
from corpuskit.sinks import store
from corpuskit.sources.packed_store import read_sequence_file
from helpers import accepted, read_rows


def test_containers_hold_ordered_key_ranges_of_all_files(spark, scratch):
    d = tables("sf0.01")
    acc = accepted(read_rows(f"{d}/corpus_files.parquet"))
    total = sum(len(r["content"]) for r in acc.values())
    target = total // 5
    loc = f"{scratch}/containers"
    summary = sorted(K.pack_into_sized_containers(spark, d, location=loc, target_bytes=target).collect(),
                     key=lambda r: r.container)
    assert 5 <= len(summary) <= 6
    for a, b in zip(summary, summary[1:]):
        assert a.last_key.encode() < b.first_key.encode()
    assert sum(r.n_records for r in summary) == len(acc)
    assert sum(r.n_bytes for r in summary) == total
    records = read_sequence_file(spark, store.latest_generation(spark, loc)).collect()
    got = Counter((r.doc_key, hashlib.sha256(bytes(r.content)).hexdigest()) for r in records)
    exp = Counter((f"{r['doc_class']}_{p}", hashlib.sha256(r["content"]).hexdigest()) for p, r in acc.items())
    assert got == exp
