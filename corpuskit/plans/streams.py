"""Streaming jobs over the change stream of the corpus roots.

Each reads ``file_changes`` with ``readStream`` and runs until everything
present has been processed (``availableNow``); called again, it resumes from
its checkpoint and saved state under ``location`` and processes only what
arrived since. New changes arrive as further files in the table's folder. A
table that is a single file is read anew when the file was replaced. State is
kept apart by corpus root, and starts anew when the listing it builds on has changed. The returned DataFrame is the job's result at that point.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.functions.paths import TRAIN_ROOT
from corpuskit.functions.text import make_doc_key
from corpuskit.plans.changes import ACCEPTED_MERGED_FILES_SQL
from corpuskit.plans.corpus_sql import DECODED_CTES_SQL, TOKENS_CTES_SQL
from corpuskit.sinks import store
from corpuskit.sinks.packed_store import files_for, write_packed_store
from corpuskit.sources.packed_store import read_generation
from corpuskit.sources.tables import corpus_files, table_path
from corpuskit.streaming import hourly
from corpuskit.streaming.tree_fold import TreeFold, accepted_versions, read_change_stream, run_fold

#: Micro-batches after which a job merges what they stored.
COMPACT_AFTER = 50


def _state_location(spark: SparkSession, tables_dir: str, job: str, location: str | None, root: str = "") -> str:
    """Folder of the state that belongs to these inputs, under ``location``.

    ``root`` names what else the state depends on.
    """
    version = store.file_version(spark, table_path(tables_dir, "file_changes"))
    base = location or store.default_location(spark, job, tables_dir)
    return f"{base.rstrip('/')}/batches-{hashlib.sha1(f'{root} {version}'.encode()).hexdigest()[:12]}"


def _fold(
    spark: SparkSession,
    tables_dir: str,
    job: str,
    location: str | None,
    root: str,
    counts: str | None,
    max_files_per_trigger: int | None,
) -> TreeFold:
    listed = store.table_version(spark, table_path(tables_dir, "corpus_files"))
    loc = _state_location(spark, tables_dir, job, location, f"{root} {listed}")
    fold = TreeFold(corpus_files(spark, tables_dir), loc, root, counts)
    changes = read_change_stream(spark, table_path(tables_dir, "file_changes"), max_files_per_trigger)
    run_fold(fold, changes, f"{loc}/checkpoint")
    fold.compact(spark, COMPACT_AFTER)
    return fold


def stream_tree_snapshot(
    spark: SparkSession,
    tables_dir: str,
    location: str | None = None,
    root: str = TRAIN_ROOT,
    max_files_per_trigger: int | None = None,
    fmt: str = "sequencefile",
) -> DataFrame:
    """Packed store of the current tree, kept up to date from the change stream.

    After the stream has caught up, the accepted files of the merged tree
    are written as a new generation of the packed store; returns its records.
    """
    fold = _fold(spark, tables_dir, "stream_tree_snapshot", location, root, None, max_files_per_trigger)
    records = accepted_versions(fold.current_files(spark), root).select(
        make_doc_key("doc_class", "path").alias("doc_key"), "content"
    )
    gen = write_packed_store(records, f"{fold.location}/packed", files_for(fold.listing, root), fmt)
    return read_generation(spark, gen, fmt)


def current_class_doc_counts(
    spark: SparkSession,
    tables_dir: str,
    location: str | None = None,
    root: str = TRAIN_ROOT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Documents per class of the current tree, maintained incrementally."""
    fold = _fold(spark, tables_dir, "current_class_doc_counts", location, root, "docs", max_files_per_trigger)
    return fold.current_counts(spark).select("doc_class", F.col("n").cast("long").alias("doc_count"))


def current_class_word_counts(
    spark: SparkSession,
    tables_dir: str,
    location: str | None = None,
    root: str = TRAIN_ROOT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Word occurrences per class of the current tree, maintained incrementally."""
    fold = _fold(spark, tables_dir, "current_class_word_counts", location, root, "words", max_files_per_trigger)
    return fold.current_counts(spark).select(
        "doc_class", "word", F.col("n").cast("long").alias("word_count")
    )


def stream_hourly_change_counts(
    spark: SparkSession,
    tables_dir: str,
    location: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Changes per event-time hour, class and kind, each hour closed two hours
    after it ends. Returns the closed windows the stream emitted plus the
    windows still open when it caught up."""
    loc = _state_location(spark, tables_dir, "stream_hourly_change_counts", location)
    output = f"{loc}/windows"
    stream = read_change_stream(spark, table_path(tables_dir, "file_changes"), max_files_per_trigger)
    hourly.run_hourly_counts(stream, output, f"{loc}/checkpoint")
    return hourly.emitted_and_open(spark, output, f"{loc}/checkpoint")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): the final results the streaming jobs reach.

# Training files per class of the merged tree.
CURRENT_CLASS_DOC_COUNTS_SQL = ACCEPTED_MERGED_FILES_SQL + """
SELECT doc_class, count(*) AS doc_count FROM accepted WHERE split = 'train' GROUP BY doc_class
"""

# The packed records of the merged tree's training files.
STREAM_TREE_SNAPSHOT_SQL = ACCEPTED_MERGED_FILES_SQL + """
SELECT doc_class || '_' || path AS doc_key, content FROM accepted WHERE split = 'train'
"""

# Distinct changes per UTC hour of event time, parent directory and kind,
# counted when received at most two hours after the hour ends.
STREAM_HOURLY_CHANGE_COUNTS_SQL = """
WITH ch AS (SELECT DISTINCT change_id, path, change, changed_at, received_at FROM file_changes),
hours AS (
  SELECT *, date_trunc('hour', timezone('UTC', changed_at)) AS window_start FROM ch
)
SELECT window_start, string_split(path, '/')[-2] AS doc_class, change, count(*) AS n_changes
FROM hours
WHERE timezone('UTC', received_at) <= window_start + INTERVAL 3 HOUR
GROUP BY ALL
"""

# Word occurrences per class over the merged tree's training files.
CURRENT_CLASS_WORD_COUNTS_SQL = ACCEPTED_MERGED_FILES_SQL + """
, docs AS (SELECT path AS id, doc_class, content FROM accepted WHERE split = 'train')
""" + DECODED_CTES_SQL + TOKENS_CTES_SQL + """
SELECT doc_class, word, count(*) AS word_count
FROM (SELECT doc_class, unnest(tokens) AS word FROM docs JOIN toks USING (id)) GROUP BY ALL
"""
