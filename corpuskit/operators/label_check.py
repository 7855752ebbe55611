"""Training files whose words speak for another class than the one they are filed under.

A file must not vouch for itself, so each is scored by a naive Bayes model of all
other files. The model is trained once: leaving one file out only lowers the counts
of its own class by what the file holds, and takes the words that nothing else holds
out of the vocabulary. Both are known when the file's bag of words meets the counts.

Files are scored in blocks of bounded size. A block gets the counts of its own words once,
however many of its files have them, so what is shuffled doesn't grow with files times classes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuskit.operators.documents import word_bags
from corpuskit.operators.naive_bayes import TIE_TOLERANCE, Model
from corpuskit.sinks.store import saved

#: Tokens in a block of files, the least number of blocks, and words scored at once.
BLOCK_TOKENS, LEAST_BLOCKS, WORDS_AT_ONCE = 3_000_000, 8, 200_000
SCORES = "path string, doc_class string, scores array<struct<doc_class:string,score:double>>"


def word_class_entries(model: Model) -> DataFrame:
    """``word, total, classes, counts``: a word's occurrences overall and in each class that
    has it, by the class's place in ``model.classes``.

    Saved, so that the join with documents can split very frequent words."""
    names = F.split(F.lit("\0".join(c for c, *_ in model.classes)), "\0")
    entry = F.struct((F.array_position(names, F.col("doc_class")) - 1).alias("k"), F.col("word_count").alias("n"))
    table = model.class_word_counts.groupBy("word").agg(F.sum("word_count").alias("total"), F.collect_list(entry).alias("entries"))
    return saved(table.select("word", "total", F.col("entries.k").alias("classes"), F.col("entries.n").alias("counts")), "word-class-counts")


def word_sums(files: pa.Table, words: pa.Table, own: np.ndarray, n_classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each file: its tokens, those that other files have too, its words that no other
    file has, and for each class the sum of its words' log counts there without the file."""
    row = np.repeat(np.arange(len(files)), files["words"].combine_chunks().value_lengths().to_numpy())
    n = files["counts"].combine_chunks().flatten().to_numpy()
    word = pc.index_in(files["words"].combine_chunks().flatten(), value_set=words["word"].combine_chunks()).to_numpy()
    elsewhere = words["total"].to_numpy()[word] > n
    count = lambda weights: np.bincount(row, weights, len(files))
    tokens, known, gone = count(n), count(n * elsewhere), count(~elsewhere)
    row, n, word = row[elsewhere], n[elsewhere], word[elsewhere]
    classes, counts = (words[c].combine_chunks().flatten().to_numpy() for c in ("classes", "counts"))
    length = words["classes"].combine_chunks().value_lengths().to_numpy().astype(np.int64)
    first, sums = np.cumsum(length) - length, np.zeros(len(files) * n_classes)
    for start in range(0, len(word), WORDS_AT_ONCE):
        some = slice(start, start + WORDS_AT_ONCE)
        found = length[word[some]]
        at = np.arange(found.sum()) + np.repeat(first[word[some]] - np.cumsum(found) + found, found)
        file, times = np.repeat(row[some], found), np.repeat(n[some], found)
        others = counts[at] - np.where(classes[at] == own[file], times, 0)
        low = row[start] * n_classes
        part = np.bincount(file * n_classes + classes[at] - low, times * np.log(others + 1))
        sums[low : low + len(part)] += part
    return tokens, known, gone, sums.reshape(len(files), n_classes)


def leave_one_out_scores(model: Model, docs: DataFrame) -> DataFrame:
    """``path, doc_class, scores`` of the files that ``model`` was trained on.

    ``scores`` has ``(doc_class, score)`` for each class that other files have: the log
    of its share of them, plus the add-one smoothed log probability of each of the
    file's words that other files have.
    """
    names, vocabulary = [c for c, *_ in model.classes], model.vocab_size
    class_tokens, class_docs = np.array([t for *_, t in model.classes]), np.array([model.class_docs[c] for c in names])
    blocks = max(LEAST_BLOCKS, -(-int(class_tokens.sum()) // BLOCK_TOKENS))
    listed = lambda field, kind: F.coalesce(F.col(f"bag.{field}"), F.array().cast(f"array<{kind}>"))
    bags = saved(
        word_bags(docs).select(
            "path",
            "doc_class",
            listed("word", "string").alias("words"),
            listed("word_count", "bigint").alias("counts"),
            F.pmod(F.xxhash64("path"), F.lit(blocks)).alias("block"),
        ),
        "word-bags",
    )
    needed = bags.select(F.col("block").alias("needed_by"), F.explode("words").alias("word")).distinct().join(word_class_entries(model), "word")

    def score(files: pa.Table, words: pa.Table) -> pa.Table:
        own = pc.index_in(files["doc_class"].combine_chunks(), value_set=pa.array(names, pa.string())).to_numpy()
        tokens, known, gone, sums = word_sums(files, words, own, len(names))
        mine = own[:, None] == np.arange(len(names))
        size = class_tokens - mine * tokens[:, None] + vocabulary - gone[:, None]
        left = class_docs - mine
        scores = np.log(np.maximum(left, 1) / (class_docs.sum() - 1 or 1)) + sums - known[:, None] * np.log(np.maximum(size, 1))
        judged = left > 0
        entries = pa.StructArray.from_arrays([pa.array(names, pa.string()).take(pa.array(np.nonzero(judged)[1])), pa.array(scores[judged])], ["doc_class", "score"])
        ends = pa.array(np.concatenate([[0], np.cumsum(judged.sum(axis=1))]), pa.int32())
        return pa.table({"path": files["path"], "doc_class": files["doc_class"], "scores": pa.ListArray.from_arrays(ends, entries)})

    return bags.groupBy("block").cogroup(needed.groupBy("needed_by")).applyInArrow(score, SCORES)


def suspect_labels(model: Model, docs: DataFrame) -> DataFrame:
    """Files that another class outscores: ``path, doc_class, own_score, suggested_class,
    suggested_score``.

    Scores within ``1e-9`` relative of the best tie. A file whose own class ties is not
    suspect; of other tied classes the smaller in byte order is suggested. Files that are
    the only one of their class can't be judged and are left out.
    """
    own = F.get(F.filter("scores", lambda s: s["doc_class"] == F.col("doc_class")), 0)["score"]
    best = F.array_max(F.transform("scores", lambda s: s["score"]))
    tied = F.filter("scores", lambda s: s["score"] >= F.col("best") - F.abs("best") * TIE_TOLERANCE)
    return (
        leave_one_out_scores(model, docs)
        .withColumn("own_score", own)
        .withColumn("best", best)
        .where(F.col("own_score") < F.col("best") - F.abs("best") * TIE_TOLERANCE)
        .withColumn("suggested", F.array_min(tied))
        .select("path", "doc_class", "own_score", F.col("suggested.doc_class").alias("suggested_class"), F.col("suggested.score").alias("suggested_score"))
    )
