"""Writing a packed store: a Hadoop SequenceFile of ``Text`` keys and
``BytesWritable`` values, sorted by key.

Spark SQL has no SequenceFile writer, so the sorted rows cross into the RDD
API once, at the very end, and are written by Hadoop's
``SequenceFileOutputFormat`` with the key and value classes given
explicitly (which also round-trips empty values and empty datasets).
Each write is a new generation of the store location (see
:mod:`corpuskit.sinks.store`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuskit.sinks import store
from corpuskit.sinks.text import sorted_for_output

SEQUENCE_FILE_OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
TEXT_CLASS = "org.apache.hadoop.io.Text"
BYTES_CLASS = "org.apache.hadoop.io.BytesWritable"
#: Content that one file of a large store should hold.
FILE_BYTES = 256 * 1024 * 1024


def files_for(listing: DataFrame, root: str) -> int | None:
    """Number of files for a store of the listed files under ``root``.

    Adaptive execution merges small key ranges but doesn't split large ones. So the
    listed lengths set the number where the session's shuffle partitions would be
    too few; None leaves it to adaptive execution. No content is read for this.
    """
    under = listing.where(F.col("path").startswith(root.rstrip("/") + "/"))
    files = -(-(under.agg(F.sum("length")).first()[0] or 0) // FILE_BYTES)
    return files if files > int(listing.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def write_sequence_file(df: DataFrame, directory: str) -> None:
    """Write ``(doc_key, content)`` rows, in their partition order, as
    SequenceFile parts under ``directory`` (which must not exist)."""
    pairs = df.select("doc_key", "content").rdd.map(lambda r: (r[0], bytes(r[1])))
    pairs.saveAsNewAPIHadoopFile(
        directory,
        SEQUENCE_FILE_OUTPUT_FORMAT,
        keyClass=TEXT_CLASS,
        valueClass=BYTES_CLASS,
    )


def write_packed_store(
    records: DataFrame, location: str, num_files: int | None = 1, fmt: str = "sequencefile"
) -> str:
    """Write keyed records sorted by ``doc_key`` (UTF-8 byte order) into a new
    generation of ``location`` as ``num_files`` range-ordered parts; returns
    the committed generation directory.

    ``fmt`` is ``"sequencefile"`` (Hadoop ``Text``/``BytesWritable`` records,
    the interchange format) or ``"parquet"`` (the same two columns, written
    and read without leaving the JVM, for stores too large to stream through
    Python workers).
    """
    gen = store.new_generation(records.sparkSession, location)
    laid = sorted_for_output(records.select("doc_key", "content"), ["doc_key"], num_files)
    if fmt == "sequencefile":
        write_sequence_file(laid, gen)
    elif fmt == "parquet":
        laid.write.parquet(gen)
    else:
        raise ValueError(f"unknown packed store format {fmt!r}")
    return gen
