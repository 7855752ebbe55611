"""Invariants: results do not depend on partitioning; a file larger than
the split size is still one whole row; counts add up to their totals."""

from __future__ import annotations

import os

from conftest import tables
from corpuskit.plans import documents as D
from corpuskit.plans import packing as K
from corpuskit.sources.whole_files import scan_whole_files
from helpers import rows_of


def test_results_do_not_depend_on_shuffle_partitions(spark):
    d = tables("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "3", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((rows_of(D.word_doc_frequency(spark, d)), rows_of(D.top_words_per_class(spark, d))))
        assert all(r == results[0] for r in results)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_file_larger_than_the_split_size_is_one_row(spark, scratch):
    root = os.path.join(scratch, "big", "cls")
    os.makedirs(root)
    # Made-up content: 3 MB of repeated words.
    data = b"word " * (3 * 1024 * 1024 // 5)
    with open(os.path.join(root, "big.txt"), "wb") as f:
        f.write(data)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(512 * 1024))
        rows = scan_whole_files(spark, os.path.join(scratch, "big")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 1 and bytes(rows[0].content) == data


def test_counts_add_up(spark, scratch):
    d = tables("sf0.01")
    stats = D.document_stats(spark, d)
    n_files = stats.count()
    n_tokens = stats.groupBy().sum("n_tokens").first()[0]
    doc_counts = K.tree_class_doc_counts(spark, d, location=f"{scratch}/dc")
    word_counts = K.tree_class_word_counts(spark, d, location=f"{scratch}/wc")
    assert doc_counts.groupBy().sum("doc_count").first()[0] == n_files
    assert word_counts.groupBy().sum("word_count").first()[0] == n_tokens
