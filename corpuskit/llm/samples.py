"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_docs: int) -> DataFrame:
    """At most ``max_docs`` documents with their label, as one partition.

    The documents whose id hashes lowest are taken, in that order, so the same
    tables always give the same sample. Only ids are ranked; texts are read for
    the chosen ones alone. Null labels and ids are left out, and of repeated
    rows one is taken.
    """
    order = F.xxhash64("doc_id", F.lit("sample"))
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(order, "doc_id")
        .limit(max_docs)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), F.max("label").alias("label"))
    )
    return texts.repartition(1).sortWithinPartitions(order, "doc_id").select("text", "label")
