"""What reports need to know of each listed file, stored apart from its content.

Reports that count or compare files only ask whether a file can be read, how many
tokens it has or which digest. The table of file facts answers that. It is brought up to
date from the listing by the files' sizes and times, so content is read once per version
of a file. Pass it to a report as ``facts`` and the report reads no content at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.operators.documents import tokenized
from corpuskit.sinks import store
from corpuskit.sources.tables import corpus_files

FACTS = "path string, modified timestamp, length bigint, readable boolean, n_tokens bigint, content_sha256 string"
VERSION = ["path", "modified", "length"]


def measured(listing: DataFrame) -> DataFrame:
    """The facts of listed files, one row per path. Unreadable files have neither
    tokens nor a digest."""
    readable = F.col("content").isNotNull()
    facts = tokenized(listing).select(
        *VERSION,
        readable.alias("readable"),
        F.when(readable, F.col("n_tokens")).alias("n_tokens"),
        F.sha2("content", 256).alias("content_sha256"),
    )
    return facts.dropDuplicates(["path"])


def refreshed(listing: DataFrame, location: str) -> DataFrame:
    """The facts stored at ``location`` after bringing them up to date with ``listing``.

    Files that are new or have another size or time are measured, and those no longer
    listed are left out. If nothing changed, only sizes and times are read. The changed
    files' span of times reaches the scan, so a table written in order of time is read
    in part.
    """
    spark = listing.sparkSession
    written = store.committed_generations(spark, location)
    if written:
        stored = spark.read.schema(FACTS).parquet(written[-1])
        listed = store.saved(listing.select(VERSION).dropDuplicates(["path"]), "listed-files")
        changed = store.saved(listed.join(stored, VERSION, "left_anti"), "changed-files")
        n, first, last = changed.agg(F.count("*"), F.min("modified"), F.max("modified")).first()
        if not n and listed.count() == stored.count():
            return stored
        facts = stored.join(listed, VERSION, "left_semi")
        if n:
            in_span = listing.where(F.col("modified").between(F.lit(first), F.lit(last)))
            facts = facts.unionByName(measured(in_span.join(changed, VERSION, "left_semi")))
    else:
        facts = measured(listing)
    written = store.new_generation(spark, location)
    facts.write.parquet(written)
    return spark.read.schema(FACTS).parquet(written)


def file_facts(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Size, time, readability, tokens and digest of every listed file, kept up to date."""
    location = location or store.default_location(spark, "file_facts", tables_dir)
    return refreshed(corpus_files(spark, tables_dir), location)
