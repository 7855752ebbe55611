"""Approximate per-class statistics in one pass with bounded memory.

Each is a mergeable sketch used as an ordinary aggregate, so Spark builds a
sketch per task (partial aggregation), ships only sketches through the
exchange and merges them per class. Memory per class is fixed by the sketch
size, not by the data; a class holding a third of all tokens costs the same
per task as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size: 2^16 buckets give a relative standard error of about
# 1.04 / 256 = 0.41%, so a 2% bound is nearly five standard errors away.
# Small vocabularies stay in the sketch's exact list/set modes.
VOCABULARY_LG_K = 16

# Frequent-items sketch size. Its a-priori error is about 3.5 / map size of
# the class's token total, with the map size the power of two above
# ``max_items / 0.75``: for 10,000 tracked items, under 0.022%.
TOP_WORDS_MAX_ITEMS = 10_000


def class_vocabulary_estimate(words: DataFrame, lg_k: int = VOCABULARY_LG_K) -> DataFrame:
    """``doc_class, est_words``: estimated distinct words per class.

    A DataSketches HLL sketch per class and task (an object buffer that grows
    only as the vocabulary does), merged per class after the exchange. The
    sketch passes over empty strings, so every word enters it behind a mark.
    """
    return words.groupBy("doc_class").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "word"), lg_k)).cast("double").alias("est_words")
    )


def frequent_words(
    words: DataFrame,
    report_share: float = 0.0015,
    max_items: int = TOP_WORDS_MAX_ITEMS,
) -> DataFrame:
    """Words whose estimated count is at least ``report_share`` of their
    class's token total: ``doc_class, word, est_count``.

    With the default sketch the estimate is within 0.022% of the total, so
    reporting at 0.15% keeps every word at or above 0.2% and no word below
    0.1%. Every item the sketch tracks is taken out of it and the threshold
    alone decides, so no candidate cap can drop a frequent word.
    """
    per_class = words.groupBy("doc_class").agg(
        F.count(F.lit(1)).alias("_n"),
        F.call_function("approx_top_k", F.col("word"), F.lit(max_items), F.lit(max_items)).alias("_top"),
    )
    return (
        per_class.select("doc_class", "_n", F.explode("_top").alias("_t"))
        .select(
            "doc_class",
            F.col("_t.item").alias("word"),
            F.col("_t.count").cast("long").alias("est_count"),
            "_n",
        )
        .where(F.col("est_count") >= F.col("_n") * F.lit(report_share))
        .drop("_n")
    )


def length_quantiles(lengths: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``doc_class, n_docs, p50, p90, p99`` of document token counts.

    ``percentile_approx`` returns actual data values with rank error at most
    ``1 / accuracy`` of the class's document count (0.01% by default).
    """
    q = F.percentile_approx("n_tokens", [0.5, 0.9, 0.99], accuracy)
    return (
        lengths.groupBy("doc_class")
        .agg(F.count(F.lit(1)).alias("n_docs"), q.alias("_q"))
        .select(
            "doc_class",
            "n_docs",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
    )
