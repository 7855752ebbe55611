"""Neighbouring words that mark a class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.operators.documents import tokenized
from corpuskit.sinks.store import saved

#: Bytes of files whose pairs one task counts. Most pairs are rare, so the counts take some
#: ten times that memory.
BYTES_AT_ONCE = 32 << 20


def in_even_parts(docs: DataFrame) -> DataFrame:
    """``docs`` dealt out by path, BYTES_AT_ONCE to a part, or in smaller parts for all cores."""
    total = docs.agg(F.sum("length")).first()[0] or 0
    return docs.repartition(max(docs.sparkSession.sparkContext.defaultParallelism, -(-total // BYTES_AT_ONCE)), "path")


def class_pair_counts(docs: DataFrame) -> DataFrame:
    """``doc_class, first_word, second_word, pair_count``: occurrences of two words next to
    each other, in that order."""
    tokens = F.col("tokens")
    n = F.greatest(F.size(tokens) - 1, F.lit(0))
    neighbours = F.arrays_zip(F.slice(tokens, F.lit(1), n).alias("first"), F.slice(tokens, F.lit(2), n).alias("second"))
    # A plain ``explode`` or a filter on the tokens is also evaluated before ``docs`` are
    # dealt out, which splits every text twice.
    pairs = tokenized(docs).select("doc_class", F.explode_outer(neighbours).alias("p")).where(F.col("p").isNotNull())
    return pairs.groupBy("doc_class", F.col("p.first").alias("first_word"), F.col("p.second").alias("second_word")).agg(F.count(F.lit(1)).alias("pair_count"))


def log_likelihood(inside: Column, in_class: Column, of_pair: Column, total: Column) -> Column:
    """Twice the sum of ``O * ln(O / E)`` over this pair or any other, inside or outside the class."""

    def term(observed: Column, row: Column, column: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed * total.cast("double") / (row.cast("double") * column))).otherwise(0.0)

    return 2 * (
        term(inside, of_pair, in_class)
        + term(of_pair - inside, of_pair, total - in_class)
        + term(in_class - inside, total - of_pair, in_class)
        + term(total - of_pair - in_class + inside, total - of_pair, total - in_class)
    )


def marker_pairs(docs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` pairs of neighbouring words that mark each class most strongly.

    Pairs are ranked by the log-likelihood ratio of their counts inside and outside the
    class; ties go by the words in byte order. Only pairs with a larger share of the
    class's pairs than of all pairs qualify. Each task keeps ``k`` pairs of a class before
    they are brought together, so a class with very many pairs isn't gathered.
    """
    counts = saved(class_pair_counts(in_even_parts(docs)), "class-pair-counts")
    classes = dict(counts.groupBy("doc_class").agg(F.sum("pair_count")).collect())
    if not classes:
        return counts.select("doc_class", F.lit(0).cast("bigint").alias("rank"), "first_word", "second_word", "pair_count", F.lit(0.0).alias("score"))
    in_class = F.create_map(*[F.lit(x) for item in classes.items() for x in item])[F.col("doc_class")]
    total, inside = F.lit(sum(classes.values())), F.col("pair_count")
    of_pair = F.sum("pair_count").over(Window.partitionBy("first_word", "second_word"))
    scored = (
        counts.withColumn("of_pair", of_pair)
        .withColumn("in_class", in_class)
        .where(inside.cast("double") * total > F.col("of_pair").cast("double") * F.col("in_class"))
        .withColumn("score", log_likelihood(inside, F.col("in_class"), F.col("of_pair"), total))
    )
    order = Window.partitionBy("doc_class").orderBy(F.col("score").desc(), "first_word", "second_word")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= k)
    return ranked.select("doc_class", "rank", "first_word", "second_word", "pair_count", "score")
