"""Counting operators over labelled documents.

All aggregates are declarative ``groupBy``/``agg`` so Catalyst plans a partial
(map-side) aggregate before every exchange: a hot class or a very common word
is pre-summed inside each task and reaches its reducer once per task, never
once per occurrence. Counts are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.functions.text import is_alpha_word
from corpuskit.operators.documents import document_word_counts, tokenized, words


def doc_class_count(docs: DataFrame, class_col: str = "doc_class") -> DataFrame:
    """Documents per class. Content is never read (Catalyst prunes it)."""
    return (
        docs.groupBy(F.col(class_col).alias("doc_class"))
        .agg(F.count(F.lit(1)).alias("doc_count"))
    )


def word_class_count(docs: DataFrame, class_col: str = "doc_class", alpha_only: bool = False) -> DataFrame:
    """Token occurrences per (class, word): term frequency, repeats counted.

    Pairs that never occur have no row. With ``alpha_only`` only tokens of
    two or more ASCII letters are kept (others are dropped, not cleaned).
    """
    w = words(docs.withColumn("doc_class", F.col(class_col)), ["doc_class"])
    if alpha_only:
        w = w.where(is_alpha_word("word"))
    return w.groupBy("doc_class", "word").agg(F.count(F.lit(1)).alias("word_count"))


def class_word_doc_stats(docs: DataFrame) -> DataFrame:
    """Per (class, word): documents containing it and total occurrences.

    Built from per-document bags of words so a document is counted once per
    word however often it repeats the word.
    """
    return (
        document_word_counts(docs)
        .groupBy("doc_class", "word")
        .agg(
            F.count(F.lit(1)).alias("n_docs"),
            F.sum("word_count").cast("long").alias("word_count"),
        )
    )


def vocabulary(class_word_stats: DataFrame) -> DataFrame:
    """Every distinct word with total occurrences, documents and classes.

    Each document has one class, so document counts add up across classes.
    """
    return class_word_stats.groupBy("word").agg(
        F.sum("word_count").cast("long").alias("total_count"),
        F.sum("n_docs").cast("long").alias("n_docs"),
        F.count(F.lit(1)).alias("n_classes"),
    )


def words_unique_to_class(class_word_stats: DataFrame) -> DataFrame:
    """Words found in exactly one class, with their count and documents there."""
    return (
        class_word_stats.groupBy("word")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("doc_class").alias("doc_class"),
            F.sum("word_count").cast("long").alias("word_count"),
            F.sum("n_docs").cast("long").alias("n_docs"),
        )
        .where(F.col("_n") == 1)
        .drop("_n")
    )


def top_words_per_class(word_counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of each class.

    Ranked by count descending, ties by word in UTF-8 byte order. The filter
    on ``row_number`` lets Spark insert a partial per-class limit before the
    exchange (``WindowGroupLimit``), so each task ships at most ``k`` rows per
    class and a class with a huge vocabulary never lands whole on one task.
    """
    w = Window.partitionBy("doc_class").orderBy(F.col("word_count").desc(), F.col("word").asc())
    return (
        word_counts.withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= k)
        .select("doc_class", "rank", "word", "word_count")
    )


def with_document_markers(docs: DataFrame, keys: list[str]) -> DataFrame:
    """Token rows of each document preceded by one marker row (``word`` NULL).

    Tokens are never NULL, so the marker lets one aggregation count
    documents and tokens together, with no second pass over the documents.
    """
    marker = F.array(F.lit(None).cast("string"))
    return tokenized(docs).select(*keys, F.explode(F.concat(marker, "tokens")).alias("word"))


def class_totals(docs: DataFrame) -> DataFrame:
    """Documents, tokens and distinct words per class, in one pass.

    One aggregate per (class, word) counts occurrences, the document markers
    counting documents; a second, per class, sums them up. Both are partial
    aggregates, so neither moves more than one row per task and key.
    """
    per_word = (
        with_document_markers(docs, ["doc_class"])
        .groupBy("doc_class", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    is_doc = F.col("word").isNull()
    return per_word.groupBy("doc_class").agg(
        F.coalesce(F.sum(F.when(is_doc, F.col("n"))), F.lit(0)).cast("long").alias("n_docs"),
        F.coalesce(F.sum(F.when(~is_doc, F.col("n"))), F.lit(0)).cast("long").alias("n_tokens"),
        F.count(F.when(~is_doc, F.lit(1))).cast("long").alias("n_words"),
    )


def token_lengths(docs: DataFrame) -> DataFrame:
    """``path``, ``doc_class`` and ``n_tokens`` of each document."""
    return tokenized(docs).select("path", "doc_class", "n_tokens")


def class_length_summary(lengths: DataFrame) -> DataFrame:
    """Count, min, max, mean and median of document lengths (in tokens) per
    class, from one ``doc_class, n_tokens`` row per document.

    The median is the smallest length ``c`` such that at least half the
    documents have at most ``c`` tokens: ``percentile_disc(0.5)``, exact, kept
    by partial aggregation as per-class frequencies of distinct lengths.
    """
    return lengths.groupBy("doc_class").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.min("n_tokens").cast("long").alias("min_tokens"),
        F.max("n_tokens").cast("long").alias("max_tokens"),
        F.avg("n_tokens").cast("double").alias("mean_tokens"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY n_tokens)").cast("long").alias("median_tokens"),
    )
