"""Validating the corpus listing, and reports over both roots and the catalogue.

The manifest and the quarantine split every listed entry under the two roots
into documents and rejects; the other reports compare classes across the
train/test split and against the class catalogue. Everything per class is
aggregated first (one row per class) and only then joined, so the joins are
between small results that adaptive execution broadcasts at run time.

Reports with an argument ``facts`` take the stored table of file facts there (see
``corpuskit.plans.facts``) and then read no file content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.functions.paths import BOTH_ROOTS, TRAIN_ROOT
from corpuskit.functions.text import class_from_key, make_doc_key
from corpuskit.operators import counts
from corpuskit.plans.corpus_sql import ACCEPTED_FILES_SQL, DECODED_CTES_SQL, TOKENS_CTES_SQL
from corpuskit.sinks import store
from corpuskit.sources.listing import (
    accepted_entries,
    accepted_files,
    distinct_paths,
    paths_outside,
    rejected_entries as rejected,
)
from corpuskit.sources.tables import class_dirs, corpus_files, listed_files, packed_records


def _location(spark: SparkSession, location: str | None, job: str, tables_dir: str) -> str:
    return location or store.default_location(spark, job, tables_dir)


def _write_table(df: DataFrame, location: str) -> str:
    gen = store.new_generation(df.sparkSession, location)
    df.write.parquet(gen)
    return gen


def check_within_roots(listing: DataFrame, roots=BOTH_ROOTS) -> None:
    """Fail when any listed path lies outside every root (reads paths only)."""
    outside = paths_outside(listing, roots).limit(1).collect()
    if outside:
        raise ValueError(f"listed path outside the corpus roots: {outside[0]['path']!r}")


def rejected_entries(
    spark: SparkSession, tables_dir: str, location: str | None = None, facts: DataFrame | None = None
) -> DataFrame:
    """Quarantine: entries under the roots that are not documents, with the
    reason, written as their own table; returns the written table."""
    loc = _location(spark, location, "rejected_entries", tables_dir)
    gen = _write_table(rejected(listed_files(spark, tables_dir, facts), BOTH_ROOTS), loc)
    return spark.read.parquet(gen)


def corpus_manifest(
    spark: SparkSession, tables_dir: str, quarantine_location: str | None = None, facts: DataFrame | None = None
) -> DataFrame:
    """Every accepted file of both roots with split, class, name and size.

    Fails if a listed path lies outside both roots, and writes the rejected
    entries to the quarantine table before returning the manifest.
    """
    listing = listed_files(spark, tables_dir, facts)
    check_within_roots(listing, BOTH_ROOTS)
    rejected_entries(spark, tables_dir, quarantine_location, facts)
    return accepted_files(listing, BOTH_ROOTS).select(
        "path", "split", "doc_class", "file_name", "length", "modified"
    )


def _class_files(spark: SparkSession, tables_dir: str, facts: DataFrame | None = None, roots=BOTH_ROOTS) -> DataFrame:
    """Accepted files in class directories only (no loose files)."""
    return accepted_files(listed_files(spark, tables_dir, facts), roots, allow_loose=False)


def _split_counts(files: DataFrame) -> DataFrame:
    return files.groupBy("doc_class").agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("split") == "test", 1)).alias("n_test"),
    )


def class_split_counts(spark: SparkSession, tables_dir: str, facts: DataFrame | None = None) -> DataFrame:
    """Train and test files per class and the test share."""
    return _split_counts(_class_files(spark, tables_dir, facts)).select(
        "doc_class",
        "n_train",
        "n_test",
        (F.col("n_test") / (F.col("n_train") + F.col("n_test"))).cast("double").alias("test_share"),
    )


def catalog_coverage(spark: SparkSession, tables_dir: str, facts: DataFrame | None = None) -> DataFrame:
    """Catalogue entries against directories present, byte-exact names."""
    present = _split_counts(_class_files(spark, tables_dir, facts)).withColumnRenamed("doc_class", "class_dir")
    catalog = class_dirs(spark, tables_dir).select("class_dir", "label_id", "retired", F.lit(True).alias("_listed"))
    return present.join(catalog, "class_dir", "full").select(
        "class_dir",
        F.coalesce("_listed", F.lit(False)).alias("in_catalog"),
        "label_id",
        "retired",
        F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
        F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
    )


def group_doc_counts(spark: SparkSession, tables_dir: str, facts: DataFrame | None = None) -> DataFrame:
    """Training files rolled up to catalogue topic groups (NULL: uncatalogued)."""
    per_class = counts.doc_class_count(_class_files(spark, tables_dir, facts, [TRAIN_ROOT]))
    catalog = class_dirs(spark, tables_dir).select(F.col("class_dir").alias("doc_class"), "top_group")
    return (
        per_class.join(catalog, "doc_class", "left")
        .groupBy("top_group")
        .agg(
            F.count(F.lit(1)).alias("n_classes"),
            F.sum("doc_count").cast("long").alias("doc_count"),
        )
    )


def class_merge_report(spark: SparkSession, tables_dir: str, facts: DataFrame | None = None) -> DataFrame:
    """Class directories that collapse into one class once packed keys are
    cut at their first underscore."""
    per_class = counts.doc_class_count(_class_files(spark, tables_dir, facts, [TRAIN_ROOT])).select(
        "doc_class", class_from_key("doc_class").alias("packed_class"), F.col("doc_count").alias("n_files")
    )
    shared = (
        per_class.groupBy("packed_class")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("packed_class")
    )
    return per_class.join(shared, "packed_class", "left_semi").select("doc_class", "packed_class", "n_files")


def exact_duplicate_contents(spark: SparkSession, tables_dir: str, facts: DataFrame | None = None) -> DataFrame:
    """Accepted non-empty files whose bytes equal another path's bytes.

    Files are grouped by SHA-256 of their content: the digest is computed
    where the file is read, before repeated entries are removed, so only
    ``(path, digest, class)`` rows are ever shuffled. Group sizes come from
    an aggregate (partial per task, so one hugely repeated content stays
    cheap) joined back on the digest. Both sides of that join are saved first, so
    adaptive execution can split the files of one such content over many tasks.
    """
    listing = listed_files(spark, tables_dir, facts)
    digest = ["content_sha256"] if facts is not None else []
    files = store.saved(distinct_paths(
        accepted_entries(listing, BOTH_ROOTS, allow_loose=False, also=digest)
        .where(F.col("length") > 0)
        .select("path", "split", "doc_class", *(digest or [F.sha2("content", 256).alias("content_sha256")]))
    ), "file-digests")
    groups = (
        files.groupBy("content_sha256")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.count_distinct("doc_class").alias("n_classes"),
        )
        .where(F.col("n_copies") > 1)
    )
    return files.join(store.saved(groups, "repeated-digests"), "content_sha256").select(
        "path",
        "split",
        "doc_class",
        "content_sha256",
        F.col("n_copies").cast("long"),
        F.col("n_classes").cast("long"),
    )


def combined_class_word_counts(spark: SparkSession, tables_dir: str, root: str = TRAIN_ROOT) -> DataFrame:
    """Word counts per class over the older packed archive plus the accepted
    files of a corpus root, both classed by their packed key."""
    new_records = accepted_files(corpus_files(spark, tables_dir), [root]).select(
        make_doc_key("doc_class", "path").alias("doc_key"), "content"
    )
    records = packed_records(spark, tables_dir).select("doc_key", "content").unionByName(new_records)
    return counts.word_class_count(records.select(class_from_key("doc_key").alias("doc_class"), "content"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the reports above return, over
# the tables registered as views under their own names.


CORPUS_MANIFEST_SQL = ACCEPTED_FILES_SQL + """
SELECT path, split, doc_class, file_name, length, modified FROM accepted
"""

REJECTED_ENTRIES_SQL = ACCEPTED_FILES_SQL + """
SELECT path, reason, length FROM judged WHERE reason IS NOT NULL
"""

CLASS_SPLIT_COUNTS_SQL = ACCEPTED_FILES_SQL + """
SELECT doc_class, count(*) FILTER (WHERE split = 'train') AS n_train,
       count(*) FILTER (WHERE split = 'test') AS n_test,
       (count(*) FILTER (WHERE split = 'test'))::DOUBLE / count(*) AS test_share
FROM accepted WHERE dir_name IS NOT NULL GROUP BY doc_class
"""

CATALOG_COVERAGE_SQL = ACCEPTED_FILES_SQL + """
, present AS (
  SELECT doc_class AS class_dir, count(*) FILTER (WHERE split = 'train') AS n_train,
         count(*) FILTER (WHERE split = 'test') AS n_test
  FROM accepted WHERE dir_name IS NOT NULL GROUP BY doc_class
)
SELECT coalesce(p.class_dir, c.class_dir) AS class_dir, c.class_dir IS NOT NULL AS in_catalog,
       c.label_id, c.retired, coalesce(p.n_train, 0) AS n_train, coalesce(p.n_test, 0) AS n_test
FROM present p FULL OUTER JOIN class_dirs c ON p.class_dir = c.class_dir
"""

GROUP_DOC_COUNTS_SQL = ACCEPTED_FILES_SQL + """
SELECT c.top_group, count(DISTINCT a.doc_class) AS n_classes, count(*) AS doc_count
FROM accepted a LEFT JOIN class_dirs c ON a.doc_class = c.class_dir
WHERE a.dir_name IS NOT NULL AND a.split = 'train'
GROUP BY c.top_group
"""

CLASS_MERGE_REPORT_SQL = ACCEPTED_FILES_SQL + """
, per_class AS (
  SELECT doc_class, split_part(doc_class, '_', 1) AS packed_class, count(*) AS n_files
  FROM accepted WHERE dir_name IS NOT NULL AND split = 'train' GROUP BY doc_class
)
SELECT doc_class, packed_class, n_files FROM per_class
WHERE packed_class IN (SELECT packed_class FROM per_class GROUP BY packed_class HAVING count(*) > 1)
"""

EXACT_DUPLICATE_CONTENTS_SQL = ACCEPTED_FILES_SQL + """
, hashed AS (
  SELECT path, split, doc_class, sha256(content) AS content_sha256
  FROM accepted WHERE dir_name IS NOT NULL AND length > 0
), groups AS (
  SELECT content_sha256, count(*) AS n_copies, count(DISTINCT doc_class) AS n_classes
  FROM hashed GROUP BY content_sha256 HAVING count(*) > 1
)
SELECT h.path, h.split, h.doc_class, h.content_sha256, g.n_copies, g.n_classes
FROM hashed h JOIN groups g USING (content_sha256)
"""

# Archive records plus the accepted training files keyed class_path, counted
# per class read back from the key.
COMBINED_CLASS_WORD_COUNTS_SQL = ACCEPTED_FILES_SQL + """
, docs AS (
  SELECT row_number() OVER () AS id, split_part(doc_key, '_', 1) AS doc_class, content FROM (
    SELECT doc_key, content FROM packed_records
    UNION ALL SELECT doc_class || '_' || path, content FROM accepted WHERE split = 'train'
  )
)
""" + DECODED_CTES_SQL + TOKENS_CTES_SQL + """
SELECT doc_class, word, count(*) AS word_count
FROM (SELECT doc_class, unnest(tokens) AS word FROM docs JOIN toks USING (id)) GROUP BY ALL
"""
