"""Physical plan shape: what reaches the scan, partial aggregation before
every exchange, no Python in the counting path, reuse of partitioning."""

from __future__ import annotations

from conftest import tables
from corpuskit.operators import word_pairs
from corpuskit.plans import documents as D
from corpuskit.plans import packing as K


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_packed_doc_count_never_reads_content(spark):
    p = plan(K.packed_doc_counts(K.packed_records(spark, tables("sf0.01"))))
    assert "ReadSchema: struct<doc_key:string>" in p
    assert "partial_count" in p


def test_word_counts_are_partially_aggregated_without_python(spark):
    p = plan(D.class_word_counts(spark, tables("sf0.01")))
    assert "partial_count" in p
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_per_document_counts_reuse_the_dedup_exchange(spark):
    p = plan(D.document_word_counts(spark, tables("sf0.01")))
    # One exchange keyed by path: de-duplication and the per-document
    # aggregate share it.
    assert p.count("Exchange hashpartitioning(path") == 1
    assert "Exchange hashpartitioning(path#" in p


def test_filters_reach_the_scan(spark):
    p = plan(D.class_storage_report(spark, tables("sf0.01")))
    assert "PushedFilters: [IsNotNull(content)" in p


def test_top_words_limits_each_class_before_the_exchange(spark):
    p = plan(D.top_words_per_class(spark, tables("sf0.01")))
    assert "WindowGroupLimit" in p


def test_words_are_counted_within_each_document(spark):
    # No hash aggregate holds a row for each word of all of a task's documents.
    assert "HashAggregate(keys=[path" not in plan(D.document_word_counts(spark, tables("sf0.01")))


def test_words_are_counted_once(spark):
    assert plan(D.document_word_counts(spark, tables("sf0.01"))).count("sort_array") == 1


def test_pairs_are_counted_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(word_pairs, "BYTES_AT_ONCE", 100)
    files = [(f"f{k}", "c", 10, bytearray(b"one two, x")) for k in range(75)] + [("empty", "c", 0, bytearray())]
    docs = spark.createDataFrame(files, "path string, doc_class string, length bigint, content binary")
    parts = word_pairs.in_even_parts(docs)
    assert parts.rdd.getNumPartitions() == 8
    counts = sorted(tuple(r) for r in word_pairs.class_pair_counts(parts).collect())
    assert counts == [("c", "one", "two,", 75), ("c", "two,", "x", 75)]
    # Texts are split after that step only.
    assert "make_valid_utf8" not in plan(word_pairs.class_pair_counts(parts)).split("REPARTITION_BY_NUM")[1]
