"""From raw documents to mixed, tokenized training data, in five steps.

Every step is written as Parquet and read again before the next, so a run that loses
machines repeats one step at most. Each takes ``(spark, docs, sf_dir)``, where
``sf_dir`` holds the tables with labels and benchmark items, and returns documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpuskit.llm.decontamination import drop_contaminated
from corpuskit.llm.mixing import mixed_documents
from corpuskit.llm.near_duplicates import keep_one_per_group
from corpuskit.llm.storage import saved
from corpuskit.llm.tokens import stored_tokens
from corpuskit.llm.toxicity import drop_toxic, fit_toxicity
from corpuskit.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones doesn't take for toxic."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't repeat benchmark items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources call for, evenly interleaved."""
    return mixed_documents(docs)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in their file, in the order of the mix; one row for each document read back from it."""
    return stored_tokens(docs, keep_order=True)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("mixing", mixed),
    ("token ids", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns what the last one returns."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
