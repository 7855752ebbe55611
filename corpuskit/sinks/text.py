"""Sorted, tab-separated text output.

Lines are ``field<TAB>field...`` with no header, quoting or escaping (an
empty field gives adjacent tabs, quotes stay as they are), each ended by LF.
Output is ordered by the key columns in UTF-8 byte order: one file by
default, or ``num_files`` range-partitioned files whose names order the key
ranges, so reading the files in name order reads the lines in key order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuskit.functions.text import tsv_line
from corpuskit.sinks import store


def sorted_for_output(df: DataFrame, order_by: Sequence[str], num_files: int | None = 1) -> DataFrame:
    """``df`` laid out as partitions globally sorted by ``order_by``.

    One file uses a single-partition exchange (the upstream stages stay
    parallel); more files use a range exchange so each file holds one key
    range. ``None`` leaves the number of ranges to adaptive execution, which
    merges neighbouring ranges into files of a sensible size, so large
    outputs are written by many tasks and small ones by few.
    """
    if num_files is None:
        laid = df.repartitionByRange(*order_by)
    elif num_files < 1:
        raise ValueError("num_files must be at least 1")
    elif num_files == 1:
        laid = df.repartition(1)
    else:
        laid = df.repartitionByRange(num_files, *order_by)
    return laid.sortWithinPartitions(*order_by)


def write_tsv(
    df: DataFrame,
    location: str,
    fields: Sequence[str],
    order_by: Sequence[str],
    num_files: int | None = 1,
) -> str:
    """Write ``fields`` as TSV lines sorted by ``order_by`` into a new
    generation of ``location``; returns the committed generation directory."""
    spark = df.sparkSession
    gen = store.new_generation(spark, location)
    lines = sorted_for_output(df, order_by, num_files).select(tsv_line(*fields).alias("value"))
    lines.write.text(gen)
    return gen


def read_numbered_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Lines of the text files in ``directory`` as ``(pos, line)``.

    ``pos`` numbers lines from 1 in the order of the files' part numbers, then
    line order within each file. No task sees more than its own split: each split's line count
    is aggregated (one small row per split), prefix sums over those rows give
    each split's first position, and each line's position is that offset plus
    its place inside the split.
    """
    raw = spark.read.text(directory).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
    )
    splits = raw.groupBy("_file", "_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first_id")
    )
    part = F.regexp_extract("_file", r"^part-(\d+)", 1).try_cast("long")
    w = Window.orderBy(part, "_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return raw.join(offsets, ["_file", "_start"]).select(
        (F.col("_offset") + (F.col("_id") - F.col("_first_id")) + 1).cast("long").alias("pos"),
        "line",
    )
