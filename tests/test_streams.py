"""Streaming jobs: final results equal the batch merge of listing and
changes, a second run over the same input changes nothing, and a stream
stopped half-way resumes from its checkpoint without losing or repeating
changes (including a change delivered twice across the stop)."""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import tables
from corpuskit.functions.text import make_doc_key
from corpuskit.operators import changes as C
from corpuskit.operators import counts
from corpuskit.plans import streams as S
from corpuskit.sinks import store
from corpuskit.sources import tables as T
from corpuskit.sources.listing import accepted_files
from corpuskit.streaming import hourly
from corpuskit.streaming.tree_fold import TreeFold, read_change_stream, run_fold
from helpers import assert_same, rows_of


def merged_docs(spark, d):
    merged = C.merge_changes(T.corpus_files(spark, d), T.file_changes(spark, d))
    return accepted_files(merged)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_equal_counting_the_merged_tree(spark, scratch, folder):
    d = tables(folder)
    docs = merged_docs(spark, d)
    got = S.current_class_doc_counts(spark, d, location=f"{scratch}/docs")
    assert_same(rows_of(got), rows_of(counts.doc_class_count(docs)), "docs")
    got_w = S.current_class_word_counts(spark, d, location=f"{scratch}/words")
    assert_same(rows_of(got_w), rows_of(counts.word_class_count(docs)), "words")
    again = S.current_class_doc_counts(spark, d, location=f"{scratch}/docs")
    assert_same(rows_of(again), rows_of(got), "rerun")


def test_snapshot_equals_merged_tree(spark, scratch):
    d = tables("odd")
    exp = merged_docs(spark, d).select(make_doc_key("doc_class", "path").alias("doc_key"), F.sha2("content", 256).alias("h"))
    got = S.stream_tree_snapshot(spark, d, location=f"{scratch}/snap").select("doc_key", F.sha2("content", 256).alias("h"))
    assert_same(rows_of(got), rows_of(exp))


@pytest.mark.parametrize("kind", ["words", "docs"])
def test_stop_and_resume_applies_each_change_once(spark, scratch, kind):
    d = tables("sf0.01")
    changes = pq.read_table(f"{d}/file_changes.parquet")
    n = changes.num_rows
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    # Arrival in three files; the last row of the first file is delivered
    # again in the second, as a repeated delivery across the stop.
    pq.write_table(changes.slice(0, n // 2), f"{incoming}/part-0.parquet")
    listing = T.corpus_files(spark, d)
    loc = f"{scratch}/fold-{kind}"
    fold = TreeFold(listing, loc, counts=kind)
    run_fold(fold, read_change_stream(spark, incoming, max_files_per_trigger=1), f"{loc}/checkpoint")
    pq.write_table(changes.slice(n // 2 - 1, n - n // 2 + 1 - n // 4), f"{incoming}/part-1.parquet")
    pq.write_table(changes.slice(n - n // 4, n // 4), f"{incoming}/part-2.parquet")
    fold = TreeFold(listing, loc, counts=kind)
    run_fold(fold, read_change_stream(spark, incoming, max_files_per_trigger=1), f"{loc}/checkpoint")
    docs = merged_docs(spark, d)
    if kind == "words":
        got = fold.current_counts(spark).select("doc_class", "word", F.col("n").alias("word_count"))
        assert_same(rows_of(got), rows_of(counts.word_class_count(docs)))
    else:
        got = fold.current_counts(spark).select("doc_class", F.col("n").alias("doc_count"))
        assert_same(rows_of(got), rows_of(counts.doc_class_count(docs)))
    columns = ["path", "content"] if kind == "words" else ["path"]
    merged = C.merge_changes(listing, T.file_changes(spark, d)).select(columns)
    assert_same(rows_of(C.current_files(fold.current_files(spark)).select(columns)), rows_of(merged))
    before = rows_of(got)
    fold.compact(spark)
    assert_same(rows_of(fold.current_counts(spark).select(*got.columns[:-1], F.col("n").alias(got.columns[-1]))), before)
    assert_same(rows_of(C.current_files(fold.current_files(spark)).select(columns)), rows_of(merged))


def test_batches_store_only_their_own_changes(spark, scratch):
    d = tables("odd")
    changes = pq.read_table(f"{d}/file_changes.parquet")
    listing, fold_at = T.corpus_files(spark, d), f"{scratch}/fold"
    fold = TreeFold(listing, fold_at, counts="docs")
    half = changes.num_rows // 2
    for k, part in enumerate((changes.slice(0, half), changes.slice(half))):
        pq.write_table(part, f"{scratch}/{k}.parquet")
        fold(spark.read.parquet(f"{scratch}/{k}.parquet"), k)
        stored = spark.read.parquet(store.committed_generations(spark, f"{fold_at}/state/batches")[k])
        assert {r.path for r in stored.select("path").collect()} == set(part["path"].to_pylist())
        assert stored.where(F.length("v.content") > 0).count() == 0


def test_hourly_counts_equal_batch_rules(spark, scratch):
    d = tables("sf0.01")
    got = S.stream_hourly_change_counts(spark, d, location=f"{scratch}/hourly")
    exp = hourly.hourly_counts(T.file_changes(spark, d), streaming=False)
    assert_same(rows_of(got), rows_of(exp))
    # Brute force over the raw rows: distinct changes counted when received
    # at most two hours after the end of their hour.
    import datetime as dt

    seen = {}
    for r in pq.read_table(f"{d}/file_changes.parquet").to_pylist():
        seen[r["change_id"]] = r
    brute = Counter()
    for r in seen.values():
        start = r["changed_at"].replace(minute=0, second=0, microsecond=0)
        if r["received_at"] <= start + dt.timedelta(hours=3):
            brute[(start.replace(tzinfo=None), r["path"].split("/")[-2], r["change"])] += 1
    got_rows = Counter({(r.window_start, r.doc_class, r.change): r.n_changes for r in got.collect()})
    assert got_rows == brute


def test_hourly_windows_resume_across_batches(spark, scratch):
    d = tables("sf0.1")
    changes = pq.read_table(f"{d}/file_changes.parquet")
    n = changes.num_rows
    incoming = os.path.join(scratch, "hourly_in")
    os.makedirs(incoming)
    loc = f"{scratch}/hourly_resume"
    output, checkpoint = f"{loc}/windows", f"{loc}/checkpoint"
    # Arrival in four files, the stream stopped after the first two.
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    for i in range(2):
        pq.write_table(changes.slice(cuts[i], cuts[i + 1] - cuts[i]), f"{incoming}/part-{i}.parquet")
    hourly.run_hourly_counts(read_change_stream(spark, incoming, max_files_per_trigger=1), output, checkpoint)
    for i in range(2, 4):
        pq.write_table(changes.slice(cuts[i], cuts[i + 1] - cuts[i]), f"{incoming}/part-{i}.parquet")
    hourly.run_hourly_counts(read_change_stream(spark, incoming, max_files_per_trigger=1), output, checkpoint)
    got = hourly.emitted_and_open(spark, output, checkpoint)
    assert not any("hourly_in" in f for f in got.inputFiles())
    emitted = spark.read.parquet(output)
    assert 0 < emitted.count() < got.count()
    assert_same(rows_of(got), rows_of(hourly.hourly_counts(T.file_changes(spark, d), streaming=False)))


def test_hourly_counts_without_changes(spark, scratch):
    none = T.file_changes(spark, tables("odd")).limit(0)
    none.write.parquet(f"{scratch}/tables/file_changes.parquet")
    assert S.stream_hourly_change_counts(spark, f"{scratch}/tables", location=f"{scratch}/none").count() == 0


def test_replaced_listed_file_reads_one_bucket_of_words(spark, scratch):
    import datetime as dt

    from test_edge_tables import TR, write_tables

    folder = write_tables(os.path.join(scratch, "tables"))
    fold = TreeFold(T.corpus_files(spark, folder), f"{scratch}/fold", counts="words")
    before = {(r.doc_class, r.word): r.n for r in fold.current_counts(spark).collect()}
    fold._listing_index(spark)
    # From here on the listing's content can't be read.
    fold.listing = fold.listing.withColumn("content", F.raise_error(F.lit("content was read")).cast("binary"))
    index, buckets = fold._word_index(spark)
    path, doc_class = index.select("path", "doc_class").first()
    own = {(doc_class, r.word): r.n for r in index.where(F.col("path") == path).collect()}
    later = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    # A made-up change that deletes a listed file.
    change = spark.createDataFrame([(1, path, "delete", later, later, None)], T.FILE_CHANGES_SCHEMA)
    versions = C.latest_versions(C.listing_versions(T.corpus_files(spark, folder))).where(F.col("path") == path)
    plan = fold._listed_words(versions, C.winning_changes(change))._jdf.queryExecution().executedPlan().toString()
    assert buckets > 1 and re.search(r"PartitionFilters: \[[^]]*\(bucket#\d+ = \d+\)", plan)
    fold(change, 0)
    after = {(r.doc_class, r.word): r.n for r in fold.current_counts(spark).collect()}
    assert after == {k: n - own.get(k, 0) for k, n in before.items() if n != own.get(k, 0)}


def test_word_fold_when_batches_need_no_listed_content(spark, scratch):
    import datetime as dt

    import pyarrow as pa

    from test_edge_tables import TR, write_tables

    folder = write_tables(os.path.join(scratch, "tables"))
    listing = T.corpus_files(spark, folder)
    incoming = os.path.join(scratch, "changes")
    os.makedirs(incoming)
    t0 = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    schema = pq.read_schema(f"{folder}/file_changes.parquet")

    def batch(name, rows):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, r)) for r in rows], schema=schema
        )
        pq.write_table(table, f"{incoming}/{name}.parquet")

    # Made-up changes. First batch replaces a listed file; the second only
    # touches new paths and the already-changed one, so it needs no listed
    # content; the third deletes a listed file that was never changed.
    batch("b0", [(10, f"{TR}/sci_med/1.txt", "put", t0, t0, b"fresh words fresh")])
    batch("b1", [
        (11, f"{TR}/pets/a.txt", "put", t0, t0, b"cat dog"),
        (12, f"{TR}/sci_med/1.txt", "put", t0 + dt.timedelta(hours=1), t0, b"fresher"),
        (13, f"{TR}/pets/b.txt", "delete", t0, t0, None),
    ])
    batch("b2", [(14, f"{TR}/sci_space/2.txt", "delete", t0, t0, None)])
    loc = f"{scratch}/fold"
    fold = TreeFold(listing, loc, counts="words")
    run_fold(fold, read_change_stream(spark, incoming, max_files_per_trigger=1), f"{loc}/checkpoint")
    all_changes = spark.read.parquet(incoming)
    expected = counts.word_class_count(accepted_files(C.merge_changes(listing, all_changes)))
    got = fold.current_counts(spark).select("doc_class", "word", F.col("n").alias("word_count"))
    assert_same(rows_of(got), rows_of(expected))
