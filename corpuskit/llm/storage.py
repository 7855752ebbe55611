"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from corpuskit.sinks.store import scratch_root


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps then start from files that outlive any executor, and their
    joins see fresh inputs that adaptive execution can split.
    """
    path = f"{scratch_root(df.sparkSession)}/corpuskit-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
