"""Token-based queries against brute-force Python versions of the same rules
(decode with replacement, Java-style split, acceptance of entries), on the
sf0.01 tables and on the small copy full of nulls and repeats."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from conftest import tables
from corpuskit.plans import documents as D
from corpuskit.plans import listing as L
from corpuskit.plans import packing as K
from helpers import (
    accepted,
    assert_same,
    class_word_counts,
    decode,
    java_split,
    key_class,
    read_rows,
    rows_of,
)

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def corpus(request):
    d = tables(request.param)
    rows = read_rows(f"{d}/corpus_files.parquet")
    packed = read_rows(f"{d}/packed_records.parquet")
    return d, rows, packed, accepted(rows)


def test_decoded_documents(spark, corpus):
    d, _, _, acc = corpus
    exp = Counter((p, r["doc_class"], decode(r["content"])) for p, r in acc.items())
    assert_same(rows_of(D.decoded_documents(spark, d)), exp)


def test_document_tokens_and_stats(spark, corpus):
    d, _, _, acc = corpus
    exp_tok = Counter()
    exp_stats = Counter()
    for p, r in acc.items():
        text = decode(r["content"])
        toks = java_split(text)
        exp_tok[(p, r["doc_class"], tuple(toks), len(toks))] += 1
        exp_stats[(p, r["doc_class"], len(r["content"]), len(text), len(toks), len(set(toks)))] += 1
    assert_same(rows_of(D.document_tokens(spark, d)), exp_tok, "tokens")
    assert_same(rows_of(D.document_stats(spark, d)), exp_stats, "stats")


def test_class_word_counts_and_tsv_output(spark, corpus, scratch):
    d, _, _, acc = corpus
    exp = class_word_counts(acc.values())
    got = K.tree_class_word_counts(spark, d, location=f"{scratch}/tree_words")
    assert_same(rows_of(got), Counter({(c, w, n): 1 for (c, w), n in exp.items()}))


def test_document_word_counts_and_doc_frequency(spark, corpus):
    d, _, _, acc = corpus
    per_doc = Counter()
    for p, r in acc.items():
        for w in java_split(decode(r["content"])):
            per_doc[(p, r["doc_class"], w)] += 1
    assert_same(rows_of(D.document_word_counts(spark, d)), Counter({(p, c, w, n): 1 for (p, c, w), n in per_doc.items()}))
    n_docs = Counter((c, w) for (p, c, w) in per_doc)
    totals = Counter()
    for (p, c, w), n in per_doc.items():
        totals[(c, w)] += n
    exp = Counter({(c, w, n_docs[(c, w)], totals[(c, w)]): 1 for (c, w) in totals})
    assert_same(rows_of(D.word_doc_frequency(spark, d)), exp)


def test_vocabulary_and_unique_words(spark, corpus):
    d, _, _, acc = corpus
    occ = Counter()
    docs = defaultdict(set)
    classes = defaultdict(set)
    per_class = Counter()
    per_class_docs = defaultdict(set)
    for p, r in acc.items():
        for w in java_split(decode(r["content"])):
            occ[w] += 1
            docs[w].add(p)
            classes[w].add(r["doc_class"])
            per_class[(r["doc_class"], w)] += 1
            per_class_docs[(r["doc_class"], w)].add(p)
    exp_vocab = Counter({(w, occ[w], len(docs[w]), len(classes[w])): 1 for w in occ})
    assert_same(rows_of(D.vocabulary(spark, d)), exp_vocab, "vocabulary")
    exp_unique = Counter()
    for w, cs in classes.items():
        if len(cs) == 1:
            (c,) = cs
            exp_unique[(w, c, per_class[(c, w)], len(per_class_docs[(c, w)]))] += 1
    assert_same(rows_of(D.words_unique_to_class(spark, d)), exp_unique, "unique")


def test_top_words_per_class(spark, corpus):
    d, _, _, acc = corpus
    cw = class_word_counts(acc.values())
    by_class = defaultdict(list)
    for (c, w), n in cw.items():
        by_class[c].append((w, n))
    exp = Counter()
    for c, items in by_class.items():
        items.sort(key=lambda x: (-x[1], x[0].encode("utf-8")))
        for rank, (w, n) in enumerate(items[:20], 1):
            exp[(c, rank, w, n)] += 1
    assert_same(rows_of(D.top_words_per_class(spark, d)), exp)


def test_class_totals_and_length_summary(spark, corpus):
    d, _, _, acc = corpus
    lengths = defaultdict(list)
    cw = class_word_counts(acc.values())
    for r in acc.values():
        lengths[r["doc_class"]].append(len(java_split(decode(r["content"]))))
    exp_totals = Counter()
    exp_summary = Counter()
    for c, ls in lengths.items():
        words = {w for (cc, w) in cw if cc == c}
        exp_totals[(c, len(ls), sum(ls), len(words))] += 1
        s = sorted(ls)
        median = next(v for v in s if 2 * sum(1 for x in s if x <= v) >= len(s))
        exp_summary[(c, len(s), s[0], s[-1], round(sum(s) / len(s), 9), median)] += 1
    assert_same(rows_of(D.class_totals(spark, d)), exp_totals, "totals")
    assert_same(rows_of(D.class_length_summary(spark, d)), exp_summary, "summary")


def test_text_encoding_issues(spark, corpus):
    d, _, _, acc = corpus
    exp = Counter()
    for p, r in acc.items():
        b = r["content"]
        try:
            b.decode("utf-8")
            malformed = False
        except UnicodeDecodeError:
            malformed = True
        bom = b.startswith(b"\xef\xbb\xbf")
        if malformed or bom:
            added = decode(b).count("�") - b.count(b"\xef\xbf\xbd") if malformed else 0
            exp[(p, r["doc_class"], malformed, bom, added)] += 1
    assert_same(rows_of(D.text_encoding_issues(spark, d)), exp)


def test_packed_word_counts_and_lines(spark, corpus, scratch):
    d, _, packed, _ = corpus
    cw = Counter()
    for r in packed:
        for w in java_split(decode(r["content"])):
            cw[(key_class(r["doc_key"]), w)] += 1
    got = K.packed_class_word_counts(spark, d, location=f"{scratch}/pw")
    assert_same(rows_of(got), Counter({(c, w, n): 1 for (c, w), n in cw.items()}), "counts")
    lines = K.word_counts_tsv(spark, d, location=f"{scratch}/pl")
    ordered = sorted(cw.items(), key=lambda kv: (kv[0][0].encode(), kv[0][1].encode()))
    exp_lines = Counter({(i, f"{c}\t{w}\t{n}"): 1 for i, ((c, w), n) in enumerate(ordered, 1)})
    assert_same(rows_of(lines), exp_lines, "lines")
    import re

    alpha = re.compile(r"[A-Za-z]{2,}[\u0085\u2028\u2029]?\Z")
    exp_alpha = Counter({(c, w, n): 1 for (c, w), n in cw.items() if alpha.match(w)})
    assert_same(rows_of(K.packed_class_word_counts_alpha(spark, d)), exp_alpha, "alpha")


def test_combined_counts_add_both_sources(spark, corpus):
    d, _, packed, acc = corpus
    cw = Counter()
    for r in packed:
        for w in java_split(decode(r["content"])):
            cw[(key_class(r["doc_key"]), w)] += 1
    for p, r in acc.items():
        for w in java_split(decode(r["content"])):
            cw[(key_class(f"{r['doc_class']}_{p}"), w)] += 1
    assert_same(rows_of(L.combined_class_word_counts(spark, d)), Counter({(c, w, n): 1 for (c, w), n in cw.items()}))


def test_pack_round_trip_and_via_pack_counts(spark, corpus, scratch):
    d, _, _, acc = corpus
    got = K.pack_corpus_tree(spark, d, location=f"{scratch}/store")
    exp = Counter((f"{r['doc_class']}_{p}", hashlib.sha256(r["content"]).hexdigest()) for p, r in acc.items())
    got_rows = Counter((r.doc_key, hashlib.sha256(bytes(r.content)).hexdigest()) for r in got.collect())
    assert_same(got_rows, exp, "pack")
    cw = Counter()
    for p, r in acc.items():
        for w in java_split(decode(r["content"])):
            cw[(key_class(f"{r['doc_class']}_{p}"), w)] += 1
    via = K.tree_word_counts_via_pack(
        spark, d, store_location=f"{scratch}/vstore", counts_location=f"{scratch}/vcounts"
    )
    assert_same(rows_of(via), Counter({(c, w, n): 1 for (c, w), n in cw.items()}), "via pack")



def test_chain_through_a_parquet_store_gives_the_same_counts(spark, corpus, scratch):
    d = corpus[0]
    seq = K.tree_word_counts_via_pack(spark, d, store_location=f"{scratch}/s1", counts_location=f"{scratch}/c1")
    pq_ = K.tree_word_counts_via_pack(
        spark, d, store_location=f"{scratch}/s2", counts_location=f"{scratch}/c2", fmt="parquet"
    )
    assert_same(rows_of(pq_), rows_of(seq))
