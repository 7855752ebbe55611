"""Toxicity scores from logistic regression trained by FTRL-proximal.

Features are the distinct word 1-grams, 2-grams and skip-grams (two words with
one between them) of a text, hashed into a fixed table. FTRL-proximal gives each
coordinate its own learning rate, and its L1 term leaves most weights at exactly
zero, so the trained model is a short list of (slot, weight) that travels with
the scoring function.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.llm.samples import labelled_sample
from corpuskit.llm.texts import LOWER_WORDS, each_text, free_name, per_text
from corpuskit.sources.tables import read_table

SLOT_BITS = 20
#: Labelled documents that training reads at most.
TRAINING_DOCS = 12_000
#: Odd multipliers that spread word hashes and keep the gram kinds apart.
SPREAD, PAIR, SKIP = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


class ToxicityModel(NamedTuple):
    """Non-zero weights by slot, and the bias."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


NOTHING_TOXIC = ToxicityModel(np.empty(0, np.int32), np.empty(0, np.float32), -35.0)


def gram_slots(text: bytes) -> np.ndarray:
    """Table slots of a text's word 1-grams, 2-grams and skip-grams."""
    words = text.translate(LOWER_WORDS).split()
    h = np.fromiter(map(crc32, words), np.uint64, len(words)) * SPREAD
    grams = np.concatenate([h, (h[:-1] * PAIR) ^ h[1:], (h[:-2] * SKIP) ^ h[2:]])
    return (grams * SPREAD >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-35.0, min(35.0, x))))


def train_ftrl(
    examples: Iterable[tuple[bytes, int]],
    rate: float = 2.0,
    smooth: float = 1.0,
    l1: float = 8.0,
    l2: float = 1.0,
    passes: int = 6,
) -> ToxicityModel:
    """Fit (text, label) pairs in the given order."""
    z, n = np.zeros(1 << SLOT_BITS), np.zeros(1 << SLOT_BITS)
    bias_z = bias_n = 0.0
    rows = [(np.unique(gram_slots(text)).astype(np.int32), label) for text, label in examples]

    def weight(zs, ns):
        shrunk = np.sign(zs) * np.maximum(np.abs(zs) - l1, 0)
        return -shrunk / ((smooth + np.sqrt(ns)) / rate + l2)

    def bias() -> float:
        return -bias_z / ((smooth + math.sqrt(bias_n)) / rate)

    for _ in range(passes):
        for slots, label in rows:
            zs, ns = z[slots], n[slots]
            w, b = weight(zs, ns), bias()
            g = sigmoid(float(w.sum()) + b) - label
            grown = ns + g * g
            z[slots] = zs + g - (np.sqrt(grown) - np.sqrt(ns)) / rate * w
            n[slots] = grown
            bias_z += g - (math.sqrt(bias_n + g * g) - math.sqrt(bias_n)) / rate * b
            bias_n += g * g
    w = weight(z, n)
    slots = np.flatnonzero(w)
    return ToxicityModel(slots.astype(np.int32), w[slots].astype(np.float32), bias())


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> ToxicityModel:
    """Train on at most ``max_docs`` labelled documents, in one task.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; rows
    with null are left out). Without labelled documents nothing counts as toxic.
    """
    sample = labelled_sample(docs, labels, "toxic", max_docs)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = train_ftrl(pair for b in batches for pair in zip(each_text(b["text"]), b["label"].to_pylist(), strict=True))
        yield pa.RecordBatch.from_pydict(
            {"slots": [model.slots.tobytes()], "weights": [model.weights.tobytes()], "bias": [model.bias]}
        )

    row = sample.mapInArrow(train, "slots binary, weights binary, bias double").first()
    if row is None:
        return NOTHING_TOXIC
    return ToxicityModel(np.frombuffer(row.slots, np.int32), np.frombuffer(row.weights, np.float32), row.bias)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability (0 to 1) that a text is toxic; an empty or null text gets the
    score of a text without features."""

    def score(texts: Iterator[bytes]) -> pa.Array:
        table = np.zeros(1 << SLOT_BITS, np.float32)
        table[model.slots] = model.weights
        scores = []
        for t in texts:
            slots = gram_slots(t)
            slots = np.unique(slots[table[slots] != 0])
            scores.append(sigmoid(float(table[slots].sum(dtype=np.float64)) + model.bias))
        return pa.array(scores, pa.float64())

    return per_text(score, "double")(text)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to ``fold`` of ``folds``, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_toxicity(spark, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never sees the held-out fifth.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 up), one
    row per row of ``documents``.
    """
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = fit_toxicity(docs, labels.where(~in_fold(F.col("doc_id"), 5, 0)))
    scored = docs.select("doc_id", toxicity_score(F.col("text"), model).alias("score"))
    return scored.select(
        "doc_id",
        in_fold(F.col("doc_id"), 5, 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """``docs`` without the documents that score ``limit`` or more; columns unchanged."""
    score = free_name(docs, "toxicity")
    return docs.withColumn(score, toxicity_score(docs["text"], model)).where(F.col(score) < limit).drop(score)
