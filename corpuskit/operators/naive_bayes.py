"""Multinomial naive Bayes over per-class word counts.

The word counts are the stated purpose of the counting job: with them,

* ``prior(c) = files of c / all training files``;
* ``p(w|c) = (count(w, c) + 1) / (tokens(c) + |V|)`` (add-one smoothing over
  the training vocabulary ``V``);
* a document scores ``ln prior(c) + sum over its tokens in V of ln p(w|c)``.

Scoring never materialises the ``class x vocabulary`` table. Because
``ln p(w|c) = ln(count(w,c) + 1) - ln(tokens(c) + |V|)`` and ``ln 1 = 0``, a
document's score for every class is::

    ln prior(c) - n_in_V * ln(tokens(c) + |V|) + sum_w n(w) * ln(count(w,c) + 1)

where the last sum only runs over classes that have seen ``w``. So a test
document only meets the per-word model rows of its own words (one joined row
per distinct word), and the per-class terms come from a small table of class
constants, which travels with the plan as three literals.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.operators import counts
from corpuskit.sinks.store import reliable_checkpoint, saved

TIE_TOLERANCE = 1e-9


def class_priors(train_docs: DataFrame) -> DataFrame:
    """``doc_class, doc_count, prior, log_prior`` from training file counts."""
    per_class = counts.doc_class_count(train_docs)
    # One row per class, so the overall total is a window over a small table.
    total = F.sum("doc_count").over(Window.partitionBy())
    return per_class.withColumn("_total", total).select(
        "doc_class",
        "doc_count",
        (F.col("doc_count") / F.col("_total")).alias("prior"),
        F.log(F.col("doc_count") / F.col("_total")).alias("log_prior"),
    )


class Model:
    """Class constants and per-word log counts of a trained model."""

    def __init__(self, train_docs: DataFrame):
        # One pass over the training files: per (class, word) occurrences,
        # with one marker row per document (word NULL) counting the files.
        # The result feeds the priors, the vocabulary size, the class totals
        # and the word table, so the lineage is cut there (reliable
        # checkpoint in the shared checkpoint folder).
        stats = (
            counts.with_document_markers(train_docs, ["doc_class"])
            .groupBy("doc_class", "word")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        stats = reliable_checkpoint(stats)
        self.class_word_counts = stats.where(F.col("word").isNotNull()).select(
            "doc_class", "word", F.col("n").alias("word_count")
        )
        is_doc = F.col("word").isNull()
        per_class = stats.groupBy("doc_class").agg(
            F.sum(F.when(is_doc, F.col("n"))).alias("docs"),
            F.coalesce(F.sum(F.when(~is_doc, F.col("n"))), F.lit(0)).alias("tokens"),
        )
        # One small job: the class rows, plus one row (class NULL) carrying the
        # vocabulary size. Training classes are directory names, never NULL.
        vocab_row = self.class_word_counts.agg(
            F.lit(None).cast("string").alias("doc_class"),
            F.lit(None).cast("long").alias("docs"),
            F.count_distinct("word").cast("long").alias("tokens"),
        )
        rows = per_class.unionByName(vocab_row).collect()
        classes = [r for r in rows if r["doc_class"] is not None]
        self.vocab_size = int(next(r["tokens"] for r in rows if r["doc_class"] is None))
        self.class_docs = {r["doc_class"]: int(r["docs"]) for r in classes}
        total = sum(self.class_docs.values())
        self.classes = sorted(
            (r["doc_class"], math.log(int(r["docs"]) / total), int(r["tokens"])) for r in classes
        )

    def log_denominator(self, tokens: int) -> float:
        return math.log(tokens + self.vocab_size)

    def class_constants(self) -> Column:
        """Array of ``(doc_class, log_prior, log_denom)`` structs, sorted by class.

        The names are one literal joined by NUL, which no directory name holds.
        """
        kind = "array<struct<doc_class:string,log_prior:double,log_denom:double>>"
        if not self.classes:
            return F.array().cast(kind)
        names, priors, tokens = zip(*self.classes)
        name = F.split(F.lit("\0".join(names)), "\0")
        prior = F.lit(np.array(priors))
        denom = F.lit(np.array([self.log_denominator(t) for t in tokens]))
        return F.arrays_zip(name, prior, denom).cast(kind)

    def word_table(self) -> DataFrame:
        """``word, entries``: per vocabulary word, ``(doc_class, ln(count+1))``
        for the classes that saw it (at most one entry per class).

        Saved, so that the join with documents can split very frequent words."""
        table = self.class_word_counts.groupBy("word").agg(
            F.collect_list(
                F.struct("doc_class", F.log(F.col("word_count") + 1).alias("log_count"))
            ).alias("entries")
        )
        return saved(table, "word-log-counts")


def word_likelihoods(model: Model) -> DataFrame:
    """``doc_class, word, word_count, log_prob`` for every class and every
    vocabulary word, zero counts included (the output is ``classes x V``)."""
    consts = model.class_constants()
    counts_map = model.class_word_counts.groupBy("word").agg(
        F.map_from_entries(F.collect_list(F.struct("doc_class", "word_count"))).alias("cm")
    )
    rows = counts_map.select("word", "cm", F.explode(consts).alias("c"))
    wc = F.coalesce(F.col("cm")[F.col("c.doc_class")], F.lit(0)).cast("long")
    return rows.select(
        F.col("c.doc_class").alias("doc_class"),
        "word",
        wc.alias("word_count"),
        (F.log(wc + 1) - F.col("c.log_denom")).alias("log_prob"),
    )


def classify(model: Model, docs: DataFrame) -> DataFrame:
    """``path, true_class, predicted_class, log_score`` for each document.

    The predicted class maximises the score; scores within ``1e-9`` relative
    of the maximum tie, and ties go to the smaller class in byte order.
    """
    # One pass over the documents: per (document, word) occurrences plus one
    # marker row per document, so every document reaches the final
    # aggregate even when none of its words is in the vocabulary. Each
    # in-vocabulary row contributes n(w) * ln(count+1) to every class that saw
    # the word and n(w) to the document's in-vocabulary token count; the
    # latter rides along as an entry with a NULL class and a factor of 1.
    bag = (
        counts.with_document_markers(docs, ["path", "doc_class"])
        .groupBy("path", F.col("doc_class").alias("true_class"), "word")
        .agg(F.count(F.lit(1)).alias("word_count"))
    )
    entry = F.struct(F.lit(None).cast("string").alias("doc_class"), F.lit(1.0).alias("log_count"))
    marker = F.struct(F.lit(None).cast("string").alias("doc_class"), F.lit(0.0).alias("log_count"))
    contributions = (
        F.when(F.col("word").isNull(), F.array(marker))
        .when(F.col("entries").isNotNull(), F.concat("entries", F.array(entry)))
        .otherwise(F.array().cast("array<struct<doc_class:string,log_count:double>>"))
    )
    per_class = (
        bag.join(model.word_table(), "word", "left")
        .select("path", "true_class", "word_count", F.explode(contributions).alias("e"))
        .groupBy("path", "true_class", F.col("e.doc_class").alias("doc_class"))
        .agg(F.sum(F.col("word_count") * F.col("e.log_count")).alias("s"))
    )
    per_doc = per_class.groupBy("path", "true_class").agg(
        F.sum(F.when(F.col("doc_class").isNull(), F.col("s"))).cast("long").alias("n_in_vocab"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("doc_class").isNotNull(), F.struct("doc_class", "s")))
        ).alias("sparse"),
    )
    n = F.coalesce(F.col("n_in_vocab"), F.lit(0))
    scores = F.transform(
        model.class_constants(),
        lambda c: F.struct(
            (
                c["log_prior"]
                - n * c["log_denom"]
                + F.coalesce(F.col("sparse")[c["doc_class"]], F.lit(0.0))
            ).alias("score"),
            c["doc_class"].alias("doc_class"),
        ),
    )
    best = F.array_max(F.transform("_scores", lambda s: s["score"]))
    tol = F.abs(F.col("_best")) * F.lit(TIE_TOLERANCE)
    predicted = F.array_min(
        F.transform(F.filter("_scores", lambda s: s["score"] >= F.col("_best") - tol), lambda s: s["doc_class"])
    )
    return (
        per_doc.withColumn("_scores", scores)
        .withColumn("_best", best)
        .select("path", "true_class", predicted.alias("predicted_class"), F.col("_best").alias("log_score"))
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """``true_class, predicted_class, n_docs`` with each true class's recall
    and each predicted class's precision alongside.

    The matrix has at most one row per pair of classes, so the row and
    column totals are windows over it rather than joins (which would
    evaluate the predictions again).
    """
    cm = predictions.groupBy("true_class", "predicted_class").agg(F.count(F.lit(1)).alias("n_docs"))
    return cm.select(
        "true_class",
        "predicted_class",
        F.col("n_docs").cast("long"),
        (F.col("n_docs") / F.sum("n_docs").over(Window.partitionBy("true_class"))).alias("share_of_true"),
        (F.col("n_docs") / F.sum("n_docs").over(Window.partitionBy("predicted_class"))).alias("share_of_predicted"),
    )



def indicative_words(model: Model, k: int = 20) -> DataFrame:
    """Per class, the ``k`` words whose smoothed probability in the class most
    exceeds their smoothed probability in all other classes together.

    ``log_ratio = ln((n_wc + 1) / (T_c + |V|)) - ln((N_w - n_wc + 1) / (T - T_c + |V|))``,
    with ``n_wc`` the word's count in the class, ``N_w`` its count in all
    classes, ``T_c`` the class's tokens and ``T`` all training tokens. Only
    words seen in the class are ranked: ``log_ratio`` descending, ties by
    word in byte order.

    ``N_w`` is a window over each word's rows (at most one per class); the
    class totals are the model's checked class constants; the top-k filter
    gets a partial per-class limit before its exchange.
    """
    tokens = F.create_map(*[x for c, _, t in model.classes for x in (F.lit(c), F.lit(t))])
    total = sum(t for _, _, t in model.classes)
    v = model.vocab_size
    n_wc = F.col("word_count")
    n_w = F.sum("word_count").over(Window.partitionBy("word"))
    t_c = tokens[F.col("doc_class")]
    ratio = F.log((n_wc + 1) / (t_c + v)) - F.log((F.col("_n_w") - n_wc + 1) / (F.lit(total) - t_c + v))
    scored = model.class_word_counts.withColumn("_n_w", n_w).withColumn("log_ratio", ratio)
    rank = F.row_number().over(
        Window.partitionBy("doc_class").orderBy(F.col("log_ratio").desc(), F.col("word").asc())
    )
    return (
        scored.withColumn("rank", rank.cast("long"))
        .where(F.col("rank") <= k)
        .select("doc_class", "rank", "word", F.col("word_count").cast("long"), "log_ratio")
    )
