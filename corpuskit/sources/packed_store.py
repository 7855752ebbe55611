"""Reading a packed store (SequenceFile of ``Text`` keys, ``BytesWritable``
values) as a ``doc_key string, content binary`` DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpuskit.sinks import store
from corpuskit.sources.tables import PACKED_RECORDS_SCHEMA

TEXT_CLASS = "org.apache.hadoop.io.Text"
BYTES_CLASS = "org.apache.hadoop.io.BytesWritable"


def read_sequence_file(spark: SparkSession, directory: str) -> DataFrame:
    """Records of the SequenceFile parts in ``directory``; rows in no order."""
    pairs = spark.sparkContext.sequenceFile(directory, TEXT_CLASS, BYTES_CLASS)
    rows = pairs.map(lambda kv: (kv[0], bytes(kv[1])))
    return spark.createDataFrame(rows, PACKED_RECORDS_SCHEMA)


def read_generation(spark: SparkSession, gen: str, fmt: str = "sequencefile") -> DataFrame:
    """Records of one generation of a packed store written as ``fmt``."""
    if fmt == "sequencefile":
        return read_sequence_file(spark, gen)
    if fmt == "parquet":
        return spark.read.schema(PACKED_RECORDS_SCHEMA).parquet(gen)
    raise ValueError(f"unknown packed store format {fmt!r}")


def read_packed_store(spark: SparkSession, location: str, fmt: str = "sequencefile") -> DataFrame:
    """The current (newest committed) generation of a packed store written
    as ``fmt`` (``"sequencefile"`` or ``"parquet"``)."""
    return read_generation(spark, store.latest_generation(spark, location), fmt)
