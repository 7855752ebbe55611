"""Unpacking an archive of keyed documents into the files it was packed from.

A packed key is the class, ``_`` and the file's URI. A class may hold underscores but no
``/``, so the key's first ``/`` is the one after ``file:``, and the class before it can be
recovered whole and checked against the file's directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.functions.text import make_doc_key
from corpuskit.sinks import store
from corpuskit.sinks.file_tree import write_files
from corpuskit.sources.tables import packed_records

SCHEME = "file:/"


def key_parts(doc_key: Column | str) -> Column:
    """``(doc_class, path)`` of a packed key, or NULL if no file can have had it.

    The path needs a directory and a name below the scheme, without empty, ``.`` or ``..``
    segments, and its directory must be the class.
    """
    key = F.col(doc_key) if isinstance(doc_key, str) else doc_key
    head = F.substring_index(key, "/", 1)
    segments = F.split(F.substring(key, F.length(head) + 2, F.length(key)), "/", -1)
    doc_class = F.substring(head, F.lit(1), F.length(head) - len("_" + SCHEME) + 1)
    sound = head.endswith("_" + SCHEME.rstrip("/")) & (F.size(segments) >= 2) & ~F.exists(segments, lambda s: s.isin("", ".", ".."))
    path = F.concat(F.lit(SCHEME), F.array_join(segments, "/"))
    return F.when(sound & (F.try_element_at(segments, F.lit(-2)) == doc_class), F.struct(doc_class.alias("doc_class"), path.alias("path")))


def restorable_files(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The files that ``records`` (doc_key, content) give back, as ``path, doc_class,
    content``, and the other records with the reason why they don't.

    Repeated records give one file. Reasons are ``bad_key``, if no file can have had the
    key, and ``conflict``, if its records hold different bytes; all records of such a key
    are set aside, since nothing tells which is current.
    """
    parts = records.withColumn("file", key_parts("doc_key"))
    by_file = parts.where(F.col("file").isNotNull()).groupBy("file").agg(F.min("content").alias("content"), F.max("content").alias("other"))
    same = F.col("content") == F.col("other")
    files = by_file.where(same).select("file.path", "file.doc_class", "content")
    conflicts = by_file.where(~same).select(make_doc_key("file.doc_class", "file.path").alias("doc_key"))
    bad = parts.where(F.col("file").isNull()).select("doc_key", "content", F.lit("bad_key").alias("reason"))
    unclear = records.join(conflicts, "doc_key", "left_semi").select("doc_key", "content", F.lit("conflict").alias("reason"))
    return files, bad.unionByName(unclear)


def over_directories(files: DataFrame) -> DataFrame:
    """The paths of ``files`` that are also a directory of another file."""
    segments = F.split("path", "/", -1)
    above = F.transform(F.sequence(F.lit(2), F.size(segments) - 1), lambda n: F.array_join(F.slice(segments, F.lit(1), n), "/"))
    return files.select("path").join(files.select(F.explode(above).alias("path")).distinct(), "path", "left_semi")


def restore_packed_archive(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """The files of the packed archive, written out with their directories and bytes.

    Each run fills a fresh generation below ``location``: ``files`` has the tree,
    ``displaced`` the files that can't lie in it because their path is also a directory,
    and ``quarantine`` the records that were set aside, as a table. A generation replaces
    the earlier one once all of it is written. Returns one row per file.
    """
    restored, set_aside = restorable_files(packed_records(spark, tables_dir))
    files = store.saved(restored, "restored-files")
    generation = store.new_generation(spark, location or store.default_location(spark, "restore_packed_archive", tables_dir))
    displaced = store.saved(over_directories(files), "displaced-files")
    for name, how in (("files", "left_anti"), ("displaced", "left_semi")):
        below = F.substring("path", F.lit(len(SCHEME) + 1), F.length("path"))
        write_files(files.join(displaced, "path", how).select(below.alias("path"), "content"), f"{generation}/{name}")
    set_aside.write.parquet(f"{generation}/quarantine")
    store.commit(spark, generation)
    return files


# Reference SQL (DuckDB dialect): keys whose class, directory and path agree, with one content.
RESTORE_PACKED_ARCHIVE_SQL = r"""
WITH keyed AS (
  SELECT DISTINCT doc_key, content, regexp_extract(doc_key, '(?s)^([^/]*)_file:/', 1) AS doc_class,
         string_split(regexp_replace(doc_key, '(?s)^[^/]*_file:/', ''), '/') AS segs
  FROM packed_records WHERE regexp_matches(doc_key, '(?s)^[^/]*_file:/')
)
SELECT 'file:/' || array_to_string(any_value(segs), '/') AS path, any_value(doc_class) AS doc_class, any_value(content) AS content
FROM keyed
WHERE len(segs) >= 2 AND segs[-2] = doc_class AND NOT list_has_any(segs, ['', '.', '..'])
GROUP BY doc_key HAVING count(*) = 1
"""
