"""Batch jobs over the change stream: merging it into the listing, and
setting aside late changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.operators import changes as C
from corpuskit.sinks import store
from corpuskit.sources.tables import corpus_files, file_changes, table_path
from corpuskit.plans.corpus_sql import ACCEPTED_FILES_TEMPLATE_SQL


def merge_file_changes(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Upsert the change stream into the stored listing; returns the merged
    listing (``path, modified, length, content``).

    The listing itself is never rewritten. ``location`` holds the latest change of
    every changed path, and readers put it over the listing. Each run adds one
    generation with the paths that have a newer change than the stored one; a run
    without such changes writes nothing.
    """
    version = store.file_version(spark, table_path(tables_dir, "file_changes"))
    loc = location or store.default_location(spark, "merge_file_changes", tables_dir, version)
    changes = C.winning_changes(file_changes(spark, tables_dir))
    stored = store.committed_generations(spark, loc)
    if stored:
        known = C.latest_versions(spark.read.parquet(*stored)).withColumnRenamed("v", "known")
        order = lambda v: F.struct(f"{v}.ts", f"{v}.change_id")
        newer = F.col("known").isNull() | (order("v") > order("known"))
        changes = changes.join(known, "path", "left").where(newer).select("path", "v")
    if not stored or not changes.isEmpty():
        stored.append(store.new_generation(spark, loc))
        changes.write.parquet(stored[-1])
    versions = C.listing_versions(corpus_files(spark, tables_dir)).unionByName(spark.read.parquet(*stored))
    return C.current_files(C.latest_versions(versions))


def late_changes(spark: SparkSession, tables_dir: str, max_delay_seconds: int = 3600) -> DataFrame:
    """Changes that arrived more than an hour after they happened."""
    return C.late_changes(file_changes(spark, tables_dir), max_delay_seconds)


def file_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each corpus file with the time it was valid."""
    return C.version_history(corpus_files(spark, tables_dir), file_changes(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the jobs above.

# Changes that arrived more than an hour after they happened, once each.
LATE_CHANGES_SQL = """
SELECT DISTINCT change_id, path, change, changed_at, received_at,
       floor((epoch_us(received_at) - epoch_us(changed_at)) / 1000000)::BIGINT AS delay_seconds
FROM file_changes
WHERE epoch_us(received_at) - epoch_us(changed_at) > 3600000000
"""

# The listing after the winning change of each path is applied.
MERGE_FILE_CHANGES_SQL = """
WITH base AS (SELECT DISTINCT path, modified, length, content FROM corpus_files),
ch AS (SELECT DISTINCT change_id, path, change, changed_at, content FROM file_changes),
win AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY changed_at DESC, change_id DESC) AS rn FROM ch)
  WHERE rn = 1
), joined AS (
  SELECT coalesce(b.path, w.path) AS path, b.modified AS b_modified, b.length AS b_length, b.content AS b_content,
         w.change, w.changed_at, w.content AS w_content, b.path IS NOT NULL AS listed, w.path IS NOT NULL AS changed
  FROM base b FULL OUTER JOIN win w ON b.path = w.path
), applied AS (
  SELECT *, changed AND (NOT listed OR changed_at > b_modified) AS applies FROM joined
)
SELECT path,
       CASE WHEN applies THEN changed_at ELSE b_modified END AS modified,
       CASE WHEN applies THEN octet_length(w_content) ELSE b_length END AS length,
       CASE WHEN applies THEN w_content ELSE b_content END AS content
FROM applied
WHERE (applies AND change = 'put') OR (NOT coalesce(applies, false) AND listed)
"""

# Accepted files of the merged tree (listing with the change stream applied).
ACCEPTED_MERGED_FILES_SQL = ACCEPTED_FILES_TEMPLATE_SQL.format(source=f"({MERGE_FILE_CHANGES_SQL}) AS merged_listing")

# Each put and listed file until the path's next event.
FILE_VERSION_HISTORY_SQL = """
WITH events AS (
  SELECT DISTINCT path, modified AS t, 'put' AS change, NULL::BIGINT AS change_id, content FROM corpus_files
  UNION ALL SELECT DISTINCT path, changed_at, change, change_id, content FROM file_changes
), spans AS (
  SELECT *, lead(t) OVER (PARTITION BY path ORDER BY t, change_id NULLS LAST) AS next_t FROM events
)
SELECT path, t AS valid_from, next_t AS valid_to, content FROM spans
WHERE change = 'put' AND (next_t IS NULL OR next_t > t)
"""
