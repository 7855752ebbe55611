"""Changes that arrive in further files, late, or for another root all count."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import tables
from corpuskit.operators import changes as C
from corpuskit.operators import counts, naive_bayes
from corpuskit.operators.sketches import class_vocabulary_estimate
from corpuskit.plans import packing
from corpuskit.plans import streams as S
from corpuskit.plans.changes import merge_file_changes
from corpuskit.plans.listing import exact_duplicate_contents
from corpuskit.sinks import store
from corpuskit.sources import tables as T
from corpuskit.sources.listing import accepted_files
from corpuskit.streaming import hourly
from corpuskit.streaming.tree_fold import read_change_stream
from helpers import TEST, TRAIN, assert_same, rows_of


def folder_with_changes(scratch: str) -> tuple[str, pa.Table]:
    """The odd tables, with the changes still to be put into a folder."""
    d = os.path.join(scratch, "tables")
    os.makedirs(f"{d}/file_changes.parquet")
    os.symlink(f"{tables('odd')}/corpus_files.parquet", f"{d}/corpus_files.parquet")
    return d, pq.read_table(f"{tables('odd')}/file_changes.parquet")


def expected(spark, d: str, root: str):
    merged = C.merge_changes(T.corpus_files(spark, d), T.file_changes(spark, d))
    return rows_of(counts.doc_class_count(accepted_files(merged, [root])))


def test_files_added_between_runs_and_other_roots_count(spark, scratch):
    d, changes = folder_with_changes(scratch)
    loc, half = f"{scratch}/out", changes.num_rows // 2
    for k, part in enumerate((changes.slice(0, half), changes.slice(half))):
        pq.write_table(part, f"{d}/file_changes.parquet/part-{k}.parquet")
        for root in (TRAIN, TEST):
            assert_same(rows_of(S.current_class_doc_counts(spark, d, location=loc, root=root)), expected(spark, d, root), root)
    keys = {r.doc_key for r in S.stream_tree_snapshot(spark, d, location=f"{scratch}/snapshot").select("doc_key").collect()}
    assert len(keys) == sum(expected(spark, d, TRAIN)[k] * k[1] for k in expected(spark, d, TRAIN))


def test_a_replaced_single_file_is_read_anew(spark, scratch):
    d, changes = folder_with_changes(scratch)
    os.rmdir(f"{d}/file_changes.parquet")
    for rows in (changes.num_rows // 3, changes.num_rows):
        pq.write_table(changes.slice(0, rows), f"{d}/file_changes.parquet")
        assert_same(rows_of(S.current_class_doc_counts(spark, d, location=f"{scratch}/out")), expected(spark, d, TRAIN))


@pytest.mark.parametrize("folder", [False, True])
def test_files_added_to_changed_in_and_removed_from_the_listing_count(spark, scratch, folder):
    rows = pq.read_table(f"{tables('sf0.001')}/corpus_files.parquet")
    shutil.copy(f"{tables('sf0.001')}/file_changes.parquet", scratch)
    listing = f"{scratch}/corpus_files.parquet"
    if folder:
        os.mkdir(listing)
        listing += "/part-0.parquet"
    pq.write_table(rows, listing)
    before = S.current_class_word_counts(spark, scratch).count()
    stamp = rows["modified"][0].as_py()
    # Invented files: a class of its own, and new words in a file that no change touches.
    added = pa.Table.from_pylist(
        [{"path": f"{TRAIN}/brand_new/{k}.txt", "modified": stamp, "length": 9, "content": b"two words"} for k in range(5)], rows.schema
    )
    pq.write_table(pa.concat_tables([rows.slice(rows.num_rows // 3), added]), listing)
    docs = accepted_files(C.merge_changes(T.corpus_files(spark, scratch), T.file_changes(spark, scratch)))
    assert_same(rows_of(S.current_class_doc_counts(spark, scratch)), rows_of(counts.doc_class_count(docs)))
    words = S.current_class_word_counts(spark, scratch)
    assert_same(rows_of(words), rows_of(counts.word_class_count(docs)))
    assert words.where("doc_class = 'brand_new'").count() == 2 and words.count() != before


def test_late_change_counts_until_two_hours_after_its_hour(spark, scratch):
    """Made-up changes; the late ones arrive batches after the stream has moved on."""
    incoming, day = f"{scratch}/incoming", dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    os.makedirs(incoming)
    schema = pq.read_schema(f"{tables('odd')}/file_changes.parquet")
    times = [(10.1, 10.2), (12.5, 12.5), (12.6, 12.6), (10.08, 12.67), (10.3, 13.01), (20, 20), (21, 21)]
    for k, (made, received) in enumerate(times):
        at = [day + dt.timedelta(hours=h) for h in (made, received)]
        row = dict(zip(schema.names, [k, f"{TRAIN}/pets/{k}.txt", "put", *at, b"x"], strict=True))
        pq.write_table(pa.Table.from_pylist([row], schema=schema), f"{incoming}/part-{k}.parquet")
        os.utime(f"{incoming}/part-{k}.parquet", (1_000_000 + k, 1_000_000 + k))
    hourly.run_hourly_counts(read_change_stream(spark, incoming, 1), f"{scratch}/windows", f"{scratch}/checkpoint")
    emitted = {r.window_start.hour: r.n_changes for r in spark.read.parquet(f"{scratch}/windows").collect()}
    assert emitted == {10: 2, 12: 2}


def test_class_names_and_empty_words_come_back_exactly(spark, scratch):
    """Made-up class directories, one with a tab in its name and one with an empty file only."""
    rows = [("a\tb_file:/r/a\tb/1", b"x y"), ("empty_file:/r/empty/1", b""), ("p-q_file:/r/p-q/1", b"z")]
    spark.createDataFrame(rows, "doc_key string, content binary").write.parquet(f"{scratch}/packed_records.parquet")
    words = packing.packed_class_word_counts(spark, scratch, location=f"{scratch}/out")
    assert {tuple(r) for r in words.collect()} == {("a\tb", "x", 1), ("a\tb", "y", 1), ("empty", "", 1), ("p-q", "z", 1)}
    assert {r.doc_class: round(r.est_words) for r in class_vocabulary_estimate(words).collect()} == {"a\tb": 2, "empty": 1, "p-q": 1}


def test_packed_tree_comes_back_in_key_order(spark, scratch):
    keys = [r.doc_key for r in packing.pack_corpus_tree(spark, tables("odd"), location=f"{scratch}/packed", num_files=5).collect()]
    assert keys == sorted(keys, key=str.encode) and len(keys) > 100


def test_many_classes_can_be_classified(spark):
    docs = spark.range(1500).select(
        F.concat(F.lit("p"), "id").alias("path"), F.format_string("c%04d", "id").alias("doc_class"), F.encode(F.concat(F.lit("w"), "id"), "utf-8").alias("content")
    )
    got = naive_bayes.classify(naive_bayes.Model(docs), docs.where("id % 100 = 3"))
    assert got.count() == 15 and got.where("true_class != predicted_class").count() == 0


def test_merging_changes_writes_changed_paths_only(spark, scratch):
    d, changes = folder_with_changes(scratch)
    loc, half = f"{scratch}/merged", changes.num_rows // 2
    for k, part in enumerate((changes.slice(0, half), changes.slice(half))):
        pq.write_table(part, f"{d}/file_changes.parquet/part-{k}.parquet")
        whole = rows_of(C.merge_changes(T.corpus_files(spark, d), T.file_changes(spark, d)))
        for _ in range(2):
            assert_same(rows_of(merge_file_changes(spark, d, loc)), whole)
            written = store.committed_generations(spark, loc)
            assert len(written) == k + 1
        assert {r.path for r in spark.read.parquet(written[k]).collect()} <= set(part["path"].to_pylist())


@pytest.fixture()
def only_split_joins(spark):
    """Settings under which a join must shuffle and every large key be split."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.files.maxPartitionBytes": "8k",
        "spark.sql.files.openCostInBytes": "1k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_a_content_copied_everywhere_is_split_over_tasks(spark, scratch, only_split_joins):
    content = F.encode(F.when(F.col("id") % 2 == 0, F.lit("the same")).otherwise(F.concat(F.lit("x"), (F.col("id") / 4).cast("long"))), "utf-8")
    listing = spark.range(20_000).select(
        F.concat(F.lit(f"{TRAIN}/c"), F.col("id") % 7, F.lit("/"), "id").alias("path"),
        F.current_timestamp().alias("modified"),
        F.octet_length(content).cast("long").alias("length"),
        content.alias("content"),
    )
    listing.write.parquet(f"{scratch}/corpus_files.parquet")
    got = exact_duplicate_contents(spark, scratch)
    assert got.groupBy("n_copies").count().orderBy(F.desc("n_copies")).first()[:] == (10_000, 10_000)
    got.collect()
    assert "skew=true" in got._jdf.queryExecution().executedPlan().toString()


def test_a_word_in_every_document_is_split_over_tasks(spark, only_split_joins):
    text = F.concat(F.lit("the w"), F.col("id") % 500)
    docs = spark.range(20_000).select(
        F.concat(F.lit("p"), "id").alias("path"), F.format_string("c%d", F.col("id") % 5).alias("doc_class"), F.encode(text, "utf-8").alias("content")
    )
    got = naive_bayes.classify(naive_bayes.Model(docs), docs)
    assert len(got.where("true_class = predicted_class").collect()) == 20_000
    got.collect()
    assert "skew=true" in got._jdf.queryExecution().executedPlan().toString()
