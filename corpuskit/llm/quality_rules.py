"""Quality filtering by weak supervision.

Each rule looks at one measure of a text and votes good (1) or bad (-1) or abstains
(0). No rule decides alone: expectation-maximisation estimates how often each rule
is right from where the rules agree over all documents, and the resulting posterior probability of good quality replaces an all-must-pass filter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.llm.storage import saved
from corpuskit.llm.texts import UPPER, per_text
from corpuskit.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
#: A-Z, a-z and the first byte of every multi-byte character, which in running text is mostly a letter.
LETTER_STARTS = UPPER + UPPER.lower() + bytes(range(0xC2, 0xF5))
#: Share of right votes that a rule is believed to have before any are seen.
START = 0.9
#: Counts of a text that the rules look at; all are longs.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_upper", "n_marks")


def repeat_words(words: list[bytes], size: int = 3) -> int:
    """Words inside windows of ``size`` words that the text holds more than once."""
    windows = list(zip(*(words[k:] for k in range(size)), strict=False))
    held = Counter(windows)
    if len(held) == len(windows):
        return 0
    total, covered = 0, 0
    for at, window in enumerate(windows):
        if held[window] > 1:
            total += at + size - max(at, covered)
            covered = at + size
    return total


def text_counts(text: bytes) -> tuple[int, ...]:
    """The COUNTS of a text. Words stand between ASCII white space."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode()),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeat_words(words),
        len(lines),
        len(text) - len(text.translate(None, LETTER_STARTS)),
        len(text) - len(text.translate(None, UPPER)),
        text.count(b"!") + text.count(b"?"),
    )


def counts_of(text: Column) -> Column:
    """A struct of COUNTS for each text; a null text counts as empty."""

    def run(texts: Iterator[bytes]) -> pa.Array:
        columns = np.array([text_counts(t) for t in texts], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(c) for c in columns.T], list(COUNTS))

    return per_text(run, f"struct<{', '.join(f'{c}:bigint' for c in COUNTS)}>")(text)


def rule_votes(counts: Column) -> dict[str, Column]:
    """The vote of every rule, by name, over a column of COUNTS. Most rules know one
    defect and abstain without it; the last knows ordinary prose."""

    def share(part: Column, whole: str, least: int = 1) -> Column:
        return F.when(counts[whole] >= least, part / counts[whole])

    bad = lambda defect: F.when(defect, -1).otherwise(0)
    length = share(counts["word_chars"], "n_words")
    return {
        "symbols on many words": bad(share(counts["n_symbols"], "n_words") >= 0.25),
        "shouting marks": bad(share(counts["n_marks"], "n_words") >= 0.4),
        "mostly capitals": bad(share(counts["n_upper"], "n_letters", 20) >= 0.5),
        "repeated word windows": bad(share(counts["n_repeat_words"], "n_words") >= 0.3),
        "repeated lines": bad(share(counts["n_dup_lines"], "n_lines", 4) >= 0.4),
        "odd word length": bad((length < 2) | (length > 15)),
        "letters almost only": F.when(share(counts["n_letters"], "word_chars") >= 0.93, 1).otherwise(0),
    }


class LabelModel(NamedTuple):
    """How often each rule is right when it votes."""

    accuracy: np.ndarray

    def weights(self) -> np.ndarray:
        return np.log(self.accuracy / (1 - self.accuracy))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of good quality for rows of votes; 0.5 where all abstain."""
        return 1 / (1 + np.exp(-votes @ self.weights()))


def fit_label_model(votes: np.ndarray, documents: np.ndarray, rounds: int = 50) -> LabelModel:
    """Expectation-maximisation over distinct vote patterns and their document counts.

    A rule starts as right in START of its votes, and that belief keeps weighing a
    tenth of them, so a rule that never meets another keeps it. No rule is taken to
    be wrong more often than right.
    """
    cast = np.abs(votes).T @ documents
    model = LabelModel(np.array([START] * votes.shape[1]))
    for _ in range(rounds):
        good = model.posterior(votes)
        right = (votes > 0).T @ (documents * good) + (votes < 0).T @ (documents * (1 - good))
        model = LabelModel(np.clip((right + START * (0.1 * cast + 1)) / (1.1 * cast + 1), 0.5, 0.995))
    return model


def fit_rules(counted: DataFrame, column: str = "counts") -> LabelModel:
    """The label model for a table with a column of COUNTS, from all of its rows.

    Only vote patterns and their numbers reach the driver: at most two to the
    power of the number of rules.
    """
    votes = rule_votes(F.col(column))
    patterns = counted.groupBy(F.array(*votes.values()).alias("votes")).agg(F.count("*").alias("n")).collect()
    table = np.array([r.votes for r in patterns], np.int64).reshape(-1, len(votes))
    return fit_label_model(table, np.array([r.n for r in patterns], float))


def good_quality(counts: Column, model: LabelModel) -> Column:
    """The posterior probability that a text is good."""
    votes = rule_votes(counts).values()
    odds = sum((vote * weight for vote, weight in zip(votes, model.weights().tolist(), strict=True)), F.lit(0.0))
    return 1 / (1 + F.exp(-odds))


def document_quality_rules(spark, sf_dir: str, keep_from: float = 0.5) -> DataFrame:
    """The rules applied to every document.

    Returns doc_id, the counts n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words, base_failed (under 50 words, or over half of them in repeated
    windows), kept (not base_failed and a posterior of ``keep_from`` or more) and
    the posterior.
    """
    docs = read_table(spark, sf_dir, "documents")
    counted = saved(docs.select("doc_id", counts_of(F.col("text")).alias("counts")), "text-counts")
    posterior = good_quality(F.col("counts"), fit_rules(counted))
    failed = (F.col("counts.n_words") < 50) | (100 * F.col("counts.n_repeat_words") > 50 * F.col("counts.n_words"))
    return counted.select(
        "doc_id",
        *(f"counts.{c}" for c in COUNTS[:5]),
        failed.alias("base_failed"),
        (~failed & (posterior >= keep_from)).alias("kept"),
        posterior.alias("posterior"),
    )
