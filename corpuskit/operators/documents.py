"""Per-document operators: decoding, tokenizing and measuring documents.

Inputs are DataFrames with a binary ``content`` column (accepted files or
packed records); outputs add columns row by row, so none of these shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuskit.functions.text import decode_utf8, tokenize


def tokenized(docs: DataFrame, content: str = "content") -> DataFrame:
    """Adds ``tokens`` (word tokens in text order, repeats kept) and ``n_tokens``."""
    return (
        docs.withColumn("tokens", tokenize(decode_utf8(content)))
        .withColumn("n_tokens", F.size("tokens").cast("long"))
    )


def words(docs: DataFrame, keys: list[str], content: str = "content") -> DataFrame:
    """One row per token occurrence: ``keys`` columns plus ``word``.

    Uses ``explode`` (not ``explode_outer``), so a document without tokens
    contributes no rows.
    """
    return docs.select(*keys, F.explode(tokenize(decode_utf8(content))).alias("word"))


def document_stats(docs: DataFrame) -> DataFrame:
    """Bytes, code points, tokens and distinct tokens of each document."""
    text = decode_utf8("content")
    toks = tokenize(text)
    return docs.select(
        "path",
        "doc_class",
        F.octet_length("content").cast("long").alias("n_bytes"),
        F.char_length(text).cast("long").alias("n_chars"),
        F.size(toks).cast("long").alias("n_tokens"),
        F.size(F.array_distinct(toks)).cast("long").alias("n_distinct"),
    )


def word_bags(docs: DataFrame) -> DataFrame:
    """``path, doc_class, bag``: each document's words with their occurrences.

    ``docs`` has one row for each document, as accepted files do. Its words are sorted and
    counted within that row, so a task holds the words of one document at a time, however
    many documents it gets. A document without words has a null bag.
    """
    sorted_words = F.sort_array(tokenize(decode_utf8("content"))).alias("tokens")
    changes = lambda i: (i == 1) | (F.get("tokens", i - 1) != F.get("tokens", i - 2))
    starts = F.when(F.size("tokens") > 0, F.filter(F.sequence(F.lit(1), F.size("tokens")), changes))
    end = lambda k: F.coalesce(F.get("starts", k + 1), F.size("tokens") + 1)
    counted = F.transform(
        "starts", lambda i, k: F.struct(F.get("tokens", i - 1).alias("word"), (end(k) - i).cast("long").alias("word_count"))
    )
    return docs.select("path", "doc_class", sorted_words).withColumn("starts", starts).select("path", "doc_class", counted.alias("bag"))


def document_word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each word within each document (see :func:`word_bags`)."""
    # Before a plain ``inline`` Spark tests each bag for being empty, which counts its words
    # again for every word.
    return word_bags(docs).select("path", "doc_class", F.inline_outer("bag")).where(F.col("word").isNotNull())
