"""Reading the corpus tables.

The jobs receive their input as tables: a listing of whole files with their
bytes (``corpus_files``), an older packed archive of keyed documents
(``packed_records``), the change stream of the corpus roots
(``file_changes``) and the class catalogue (``class_dirs``). Each lives as
Parquet under one directory, one table per ``<name>.parquet`` path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CORPUS_FILES_SCHEMA = "path string, modified timestamp, length bigint, content binary"
PACKED_RECORDS_SCHEMA = "doc_key string, content binary"
FILE_CHANGES_SCHEMA = (
    "change_id bigint, path string, change string, changed_at timestamp, "
    "received_at timestamp, content binary"
)
CLASS_DIRS_SCHEMA = (
    "class_dir string, top_group string, label_id int, retired boolean, "
    "created timestamp, description string"
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the corpus as a DataFrame (lazy; columns are pruned by use)."""
    return spark.read.parquet(table_path(tables_dir, name))


#: Session setting: partitions that a table read for per-file work is spread to. Off if unset.
READ_PARTITIONS = "spark.corpuskit.readPartitions"


def spread(df: DataFrame, key: str | None = None) -> DataFrame:
    """``df`` dealt out to as many partitions as the READ_PARTITIONS setting asks for.

    Per-row work on file content runs in the scan's tasks, one for each split of
    the table. That suits a large table; a small one stored as a single row group is
    one task, and a session that reads such tables can set this. Rows go by hash of
    ``key`` when given (a later aggregation on that key then reuses the partitioning),
    else round-robin.
    """
    target = int(df.sparkSession.conf.get(READ_PARTITIONS, "0"))
    if not target:
        return df
    return df.repartition(target, key) if key else df.repartition(target)


def corpus_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "corpus_files"), "path")


def listed_files(spark: SparkSession, tables_dir: str, facts: DataFrame | None = None) -> DataFrame:
    """The listing for reports that only ask whether a file has content.

    With ``facts`` (from ``corpuskit.plans.facts``) it comes from that table, and readable
    files have empty bytes as content; the facts follow as further columns.
    """
    if facts is None:
        return corpus_files(spark, tables_dir)
    return facts.withColumn("content", F.when(F.col("readable"), F.unhex(F.lit(""))))


def packed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "packed_records"))


def file_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "file_changes")


def class_dirs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "class_dirs")
