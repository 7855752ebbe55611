"""A quality classifier that learns which passages of a document matter.

A document is a bag of passages, and only the whole bag has a label. Each passage
is encoded on its own; gated attention gives it a weight, learned from the document
labels alone; and the weighted mean of the encodings is scored. A long text with
one ruined passage can so be told from a clean one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.llm.samples import labelled_sample
from corpuskit.llm.texts import UPPER, each_text, per_text
from corpuskit.llm.toxicity import in_fold
from corpuskit.sources.tables import read_table

PASSAGE_WORDS = 64
HIDDEN, GATES = 24, 12
#: Labelled documents that training reads at most.
TRAINING_DOCS = 6_000


def byte_groups() -> np.ndarray:
    """Group of each byte: letters by case, digits, white space and control bytes,
    non-ASCII bytes, and every other character in a group of its own."""
    names = [chr(b) for b in range(128)] + ["high"] * 128
    for name, span in {"blank": range(33), "digit": b"0123456789", "upper": UPPER, "lower": UPPER.lower()}.items():
        for b in span:
            names[b] = name
    return np.array([sorted(set(names)).index(n) for n in names])


GROUPS = byte_groups()
N_GROUPS = int(GROUPS.max()) + 1
FEATURES = N_GROUPS + 4


def passage_features(text: bytes) -> np.ndarray:
    """One row per passage of PASSAGE_WORDS words: shares of the byte groups, and how
    long, how varied and how repetitive its words are. A text without words is one
    passage of zeros."""
    words = text.split()
    rows = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), FEATURES))
    for k, at in enumerate(range(0, len(words), PASSAGE_WORDS)):
        own = words[at : at + PASSAGE_WORDS]
        joined = b" ".join(own)
        rows[k, :N_GROUPS] = np.bincount(GROUPS[np.frombuffer(joined, np.uint8)], minlength=N_GROUPS) / len(joined)
        same = sum(map(bytes.__eq__, own, own[1:]))
        rows[k, N_GROUPS:] = len(joined) / len(own) / 10, len(set(own)) / len(own), same / len(own), len(own) / PASSAGE_WORDS
    return rows


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class AttentionModel:
    """Passage encoder, gated attention and document score, trained by Adam."""

    SHAPES = {
        "encode": (FEATURES, HIDDEN),
        "shift": (HIDDEN,),
        "view": (HIDDEN, GATES),
        "gate": (HIDDEN, GATES),
        "weigh": (GATES,),
        "score": (HIDDEN,),
        "bias": (1,),
    }

    def __init__(self, mean: np.ndarray, spread: np.ndarray, weights: dict[str, np.ndarray]):
        self.mean, self.spread, self.weights = mean, spread, weights

    def forward(self, x: np.ndarray, starts: np.ndarray) -> tuple:
        """x: standardised passages of all documents in a row; starts: where each begins."""
        w = self.weights
        h = np.tanh(x @ w["encode"] + w["shift"])
        view, gate = np.tanh(h @ w["view"]), sigmoid(h @ w["gate"])
        sizes = np.diff(np.append(starts, len(x)))
        raw = view * gate @ w["weigh"]
        raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
        attention = raw / np.repeat(np.add.reduceat(raw, starts), sizes)
        whole = np.add.reduceat(attention[:, None] * h, starts)
        return sigmoid(whole @ w["score"] + w["bias"]), whole, attention, h, view, gate, sizes

    def gradients(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        w = self.weights
        p, whole, attention, h, view, gate, sizes = self.forward(x, starts)
        off = (p - labels) / len(labels)
        to_whole = np.repeat(off, sizes)[:, None] * w["score"]
        pull = (to_whole * h).sum(axis=1)
        to_raw = attention * (pull - np.repeat(np.add.reduceat(attention * pull, starts), sizes))
        to_view = to_raw[:, None] * w["weigh"] * gate * (1 - view**2)
        to_gate = to_raw[:, None] * w["weigh"] * view * gate * (1 - gate)
        to_h = (attention[:, None] * to_whole + to_view @ w["view"].T + to_gate @ w["gate"].T) * (1 - h**2)
        return {
            "encode": x.T @ to_h,
            "shift": to_h.sum(axis=0),
            "view": h.T @ to_view,
            "gate": h.T @ to_gate,
            "weigh": (view * gate).T @ to_raw,
            "score": whole.T @ off,
            "bias": off.sum(keepdims=True),
        }

    def predict(self, bags: list[np.ndarray]) -> np.ndarray:
        if not bags:
            return np.empty(0)
        starts = np.cumsum([0, *map(len, bags[:-1])])
        return self.forward((np.concatenate(bags) - self.mean) / self.spread, starts)[0]


def train_attention(examples: Iterable[tuple[bytes, int]], passes: int = 10, batch: int = 64, rate: float = 0.01) -> AttentionModel:
    """Fit (text, label) pairs; the same pairs in the same order give the same model."""
    pairs = [(passage_features(text), label) for text, label in examples]
    r = np.random.default_rng(0)
    weights = {k: r.normal(0, shape[0] ** -0.5, shape) if len(shape) > 1 else np.zeros(shape) for k, shape in AttentionModel.SHAPES.items()}
    weights["weigh"] = r.normal(0, 0.1, GATES)
    every = np.concatenate([x for x, _ in pairs] or [np.zeros((1, FEATURES))])
    model = AttentionModel(every.mean(axis=0), every.std(axis=0) + 0.01, weights)
    pairs = [((x - model.mean) / model.spread, label) for x, label in pairs]
    first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    step = 0
    for _ in range(passes):
        order = r.permutation(len(pairs))
        for at in range(0, len(order), batch):
            own = [pairs[k] for k in order[at : at + batch]]
            starts = np.cumsum([0, *(len(x) for x, _ in own[:-1])])
            step += 1
            for k, g in model.gradients(np.concatenate([x for x, _ in own]), starts, np.array([y for _, y in own])).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                weights[k] -= rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> AttentionModel:
    """Train on at most ``max_docs`` labelled documents, in one task.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 or 1; rows
    with null are left out). Without labelled documents every text scores 0.5.
    """
    sample = labelled_sample(docs, labels, "quality", max_docs)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = train_attention(pair for b in batches for pair in zip(each_text(b["text"]), b["label"].to_pylist(), strict=True))
        parts = [m.mean, m.spread, *m.weights.values()]
        yield pa.RecordBatch.from_pydict({"weights": [np.concatenate([p.ravel() for p in parts]).tobytes()]})

    row = sample.mapInArrow(train, "weights binary").first()
    if row is None:
        return train_attention([])
    flat = np.frombuffer(row.weights)
    shapes = [(FEATURES,), (FEATURES,), *AttentionModel.SHAPES.values()]
    ends = np.cumsum([int(np.prod(s)) for s in shapes])
    mean, spread, *rest = (part.reshape(s) for part, s in zip(np.split(flat, ends[:-1]), shapes, strict=True))
    return AttentionModel(mean, spread, dict(zip(AttentionModel.SHAPES, rest, strict=True)))


def quality_score(text: Column, model: AttentionModel) -> Column:
    """Probability (0 to 1) that a text is of good quality; null and empty texts are
    scored as one passage without words."""

    def score(texts: Iterator[bytes]) -> pa.Array:
        scores = [model.predict([passage_features(t)])[0] for t in texts]
        return pa.array(scores, pa.float64())

    return per_text(score, "double")(text)


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Quality of every document, by a model that never sees the held-out quarter.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from 0.7 up), one
    row per row of ``documents``.
    """
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    scored = docs.select("doc_id", quality_score(F.col("text"), fit_quality(docs, labels.where(~held_out))).alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
