"""Classifiers reach held-out accuracy on made-up documents, and score odd texts."""

from __future__ import annotations

import random
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from corpuskit.llm.quality_classifier import AttentionModel, fit_quality, passage_features, quality_score, train_attention
from corpuskit.llm.toxicity import drop_toxic, fit_toxicity, in_fold, toxicity_score


def made_up_documents(spark):
    """Plain prose; toxic documents hold an invented insult, bad ones a stretch of noise."""
    r = random.Random(1)
    words = [a + b + c for a in "bdfglmnprst" for b in "aeiou" for c in ("n", "ra", "lik", "o", "st")]
    rows, labels = [], []
    for i in range(900):
        text = [r.choice(words) for _ in range(r.choice([30, 100, 400]))]
        toxic, bad = i % 4 == 0, i % 3 == 0
        if toxic:
            text[r.randrange(len(text))] = r.choice(["grubling", "Snarfwit!"])
        if bad:
            at = r.randrange(len(text))
            text[at : at + 60] = ["#" + r.choice(words).upper() + "%%" for _ in range(60)]
        rows.append((i, " ".join(text), i))
        labels.append((i, int(not bad), int(toxic)))
    labels += [(5, None, None), (None, 1, 1), (0, labels[0][1], 1)]
    return spark.createDataFrame(rows, "doc_id int, text string, score int"), spark.createDataFrame(labels, "doc_id int, quality int, toxic int")


def test_held_out_accuracy(spark):
    docs, labels = made_up_documents(spark)
    test = in_fold(F.col("doc_id"), 5, 0)
    seen = labels.where(~test)
    toxic, quality = fit_toxicity(docs, seen, 600), fit_quality(docs, seen, 600)
    held_out = docs.where(test).select("doc_id", toxicity_score("text", toxic).alias("t"), quality_score("text", quality).alias("q")).collect()
    assert len(held_out) == sum(crc32(str(i).encode()) % 5 == 0 for i in range(900))
    assert np.mean([(r.t >= 0.5) == (r.doc_id % 4 == 0) for r in held_out]) > 0.95
    assert np.mean([(r.q >= 0.7) == (r.doc_id % 3 != 0) for r in held_out]) > 0.95
    kept = drop_toxic(docs, toxic)
    assert kept.columns == docs.columns and 600 < kept.count() < 720


def test_odd_texts_and_no_labels(spark):
    docs, labels = made_up_documents(spark)
    odd = spark.createDataFrame([(None,), ("",), (" \n",), ("é" * 9000,), ("x " * 40_000,)], "text string")
    for few in (labels, labels.limit(0)):
        scores = odd.select(toxicity_score("text", fit_toxicity(docs, few)), quality_score("text", fit_quality(docs, few))).collect()
        assert all(0 <= s <= 1 for row in scores for s in row)
        assert scores[0] == scores[1] == scores[2]


def test_gradients_match_differences():
    r = np.random.default_rng(3)
    model = train_attention([(b"ab cd " * 50, 1), (b"# 12 % " * 70, 0)], passes=1)
    bags = [(passage_features(t) - model.mean) / model.spread for t in (b"ab #1 " * 80, b"", b"Zz. " * 130)]
    x, starts, labels = np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])]), np.array([1, 0, 1])
    model.weights = {k: r.normal(0, 0.3, shape) for k, shape in AttentionModel.SHAPES.items()}

    def loss() -> float:
        p = model.forward(x, starts)[0]
        return -np.mean(np.log(np.where(labels, p, 1 - p)))

    for name, gradient in model.gradients(x, starts, labels).items():
        at = tuple(r.integers(0, s) for s in gradient.shape)
        model.weights[name][at] += 1e-6
        up = loss()
        model.weights[name][at] -= 2e-6
        assert abs((up - loss()) / 2e-6 - gradient[at]) < 1e-6, name
        model.weights[name][at] += 1e-6
