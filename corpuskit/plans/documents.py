"""Per-document and per-word reports over the accepted files of a corpus root.

Each function reads the listing table under ``tables_dir`` and returns a
lazy DataFrame; ``root`` selects the corpus root (train by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.functions.paths import TRAIN_ROOT
from corpuskit.functions.text import decode_utf8, starts_with_bom
from corpuskit.operators import counts, documents
from corpuskit.plans.corpus_sql import ACCEPTED_FILES_SQL, DECODED_CTES_SQL, TOKENS_CTES_SQL
from corpuskit.sources.listing import accepted_entries, accepted_files, distinct_paths
from corpuskit.sources.tables import corpus_files, listed_files


def accepted(spark: SparkSession, tables_dir: str, root: str = TRAIN_ROOT) -> DataFrame:
    return accepted_files(corpus_files(spark, tables_dir), [root])


def entries(spark: SparkSession, tables_dir: str, root: str = TRAIN_ROOT) -> DataFrame:
    """Accepted entries before de-duplication (see ``distinct_paths``)."""
    return accepted_entries(corpus_files(spark, tables_dir), [root])


def decoded_documents(spark: SparkSession, tables_dir: str, root: str = TRAIN_ROOT) -> DataFrame:
    """Each accepted file's text, malformed bytes replaced rather than failing."""
    return accepted(spark, tables_dir, root).select("path", "doc_class", decode_utf8("content").alias("text"))


def document_tokens(spark: SparkSession, tables_dir: str, root: str = TRAIN_ROOT) -> DataFrame:
    """Each accepted file's word tokens in order, as the word count sees them."""
    return (
        documents.tokenized(accepted(spark, tables_dir, root))
        .select("path", "doc_class", "tokens", "n_tokens")
    )


def document_stats(spark: SparkSession, tables_dir: str, root: str = TRAIN_ROOT) -> DataFrame:
    """Bytes, characters, tokens and distinct tokens of every accepted file.

    Measured where the file is read; only the measurements are shuffled.
    """
    return distinct_paths(documents.document_stats(entries(spark, tables_dir, root)))


def document_word_counts(spark: SparkSession, tables_dir: str, root: str = TRAIN_ROOT) -> DataFrame:
    """Bag of words of each accepted file: occurrences of each word in it."""
    return documents.document_word_counts(accepted(spark, tables_dir, root)).select(
        "path", "doc_class", "word", "word_count"
    )


def word_doc_frequency(spark: SparkSession, tables_dir: str, root: str = TRAIN_ROOT) -> DataFrame:
    """Per class and word: files containing the word and its total occurrences."""
    return counts.class_word_doc_stats(accepted(spark, tables_dir, root)).select(
        "doc_class", "word", "n_docs", "word_count"
    )


def vocabulary(spark: SparkSession, tables_dir: str, root: str = TRAIN_ROOT) -> DataFrame:
    """Every distinct word with its occurrences, files and classes."""
    stats = counts.class_word_doc_stats(accepted(spark, tables_dir, root))
    return counts.vocabulary(stats).select("word", "total_count", "n_docs", "n_classes")


def words_unique_to_class(spark: SparkSession, tables_dir: str, root: str = TRAIN_ROOT) -> DataFrame:
    """Words that occur in exactly one class."""
    stats = counts.class_word_doc_stats(accepted(spark, tables_dir, root))
    return counts.words_unique_to_class(stats).select("word", "doc_class", "word_count", "n_docs")


def class_word_counts(spark: SparkSession, tables_dir: str, root: str = TRAIN_ROOT) -> DataFrame:
    """Token occurrences per (class, word), full directory names as classes."""
    return counts.word_class_count(accepted(spark, tables_dir, root))


def top_words_per_class(
    spark: SparkSession, tables_dir: str, k: int = 20, root: str = TRAIN_ROOT
) -> DataFrame:
    """The ``k`` most frequent words of each class, ties broken by word."""
    return counts.top_words_per_class(class_word_counts(spark, tables_dir, root), k)


def class_totals(spark: SparkSession, tables_dir: str, root: str = TRAIN_ROOT) -> DataFrame:
    """Documents, tokens and distinct words per class."""
    return counts.class_totals(accepted(spark, tables_dir, root))


def class_length_summary(
    spark: SparkSession, tables_dir: str, root: str = TRAIN_ROOT, facts: DataFrame | None = None
) -> DataFrame:
    """Count, minimum, maximum, mean and median document length per class.

    Token counts are taken where each file is read; only they are shuffled. With the
    stored ``facts`` of the files no content is read.
    """
    if facts is None:
        lengths = counts.token_lengths(entries(spark, tables_dir, root))
    else:
        lengths = accepted_entries(listed_files(spark, tables_dir, facts), [root], also=["n_tokens"])
    lengths = distinct_paths(lengths.select("path", "doc_class", "n_tokens"))
    return counts.class_length_summary(lengths)


def class_storage_report(
    spark: SparkSession, tables_dir: str, root: str = TRAIN_ROOT, facts: DataFrame | None = None
) -> DataFrame:
    """Per class: files, bytes, empty and small files, largest file, time span.

    With the stored ``facts`` of the files no content is read.
    """
    small_limit = 4096
    return (
        accepted_files(listed_files(spark, tables_dir, facts), [root])
        .groupBy("doc_class")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("total_bytes"),
            F.count(F.when(F.col("length") == 0, 1)).alias("n_empty"),
            F.count(F.when(F.col("length") < small_limit, 1)).alias("n_small"),
            F.max("length").cast("long").alias("max_bytes"),
            F.min("modified").alias("first_modified"),
            F.max("modified").alias("last_modified"),
        )
    )


def text_encoding_issues(spark: SparkSession, tables_dir: str, root: str = TRAIN_ROOT) -> DataFrame:
    """Accepted files whose bytes are not clean UTF-8 or start with a BOM.

    ``n_replaced`` is the number of U+FFFD characters decoding adds: those in
    the repaired text minus the genuine ones already in the bytes. A genuine
    U+FFFD is the byte triple EF BF BD, which a malformed sequence can never
    absorb (EF is a lead byte), so it is counted on the hex form of the bytes,
    aligned to byte boundaries. Only malformed files pay for this.
    """
    raw_text = F.col("content").cast("string")
    valid = F.is_valid_utf8(raw_text)
    fixed = F.make_valid_utf8(raw_text)
    in_text = F.char_length(fixed) - F.char_length(F.replace(fixed, F.lit("\ufffd"), F.lit("")))
    spaced_hex = F.regexp_replace(F.hex("content"), "(..)", "$1 ")
    genuine = F.regexp_count(spaced_hex, F.lit("EF BF BD "))
    flagged = (
        entries(spark, tables_dir, root)
        .select(
            "path",
            "doc_class",
            (~valid).alias("malformed"),
            starts_with_bom("content").alias("has_bom"),
            F.when(valid, F.lit(0)).otherwise(in_text - genuine).cast("long").alias("n_replaced"),
        )
        .where(F.col("malformed") | F.col("has_bom"))
    )
    return distinct_paths(flagged)


# Reference SQL (DuckDB dialect) for the per-class storage report.
CLASS_STORAGE_REPORT_SQL = ACCEPTED_FILES_SQL + """
SELECT doc_class, count(*) AS n_files, sum(length) AS total_bytes,
       count(*) FILTER (WHERE length = 0) AS n_empty, count(*) FILTER (WHERE length < 4096) AS n_small,
       max(length) AS max_bytes, min(modified) AS first_modified, max(modified) AS last_modified
FROM accepted WHERE split = 'train' GROUP BY doc_class
"""


# Accepted training files (loose files included) as ``docs(id, doc_class,
# content)``, decoded and tokenized, with ``words(id, doc_class, word)``.
TRAIN_WORDS_SQL = ACCEPTED_FILES_SQL + """
, docs AS (SELECT path AS id, doc_class, content FROM accepted WHERE split = 'train')
""" + DECODED_CTES_SQL + TOKENS_CTES_SQL + """
, words AS (SELECT id, doc_class, unnest(tokens) AS word FROM docs JOIN toks USING (id))
"""

DECODED_DOCUMENTS_SQL = TRAIN_WORDS_SQL + """
SELECT id AS path, doc_class, text FROM docs JOIN decoded USING (id)
"""

DOCUMENT_TOKENS_SQL = TRAIN_WORDS_SQL + """
SELECT id AS path, doc_class, tokens, len(tokens) AS n_tokens FROM docs JOIN toks USING (id)
"""

DOCUMENT_STATS_SQL = TRAIN_WORDS_SQL + """
SELECT id AS path, doc_class, octet_length(content) AS n_bytes, length(text) AS n_chars,
       len(tokens) AS n_tokens, len(list_distinct(tokens)) AS n_distinct
FROM docs JOIN decoded USING (id) JOIN toks USING (id)
"""

DOCUMENT_WORD_COUNTS_SQL = TRAIN_WORDS_SQL + """
SELECT id AS path, doc_class, word, count(*) AS word_count FROM words GROUP BY ALL
"""

CLASS_WORD_COUNTS_SQL = TRAIN_WORDS_SQL + """
SELECT doc_class, word, count(*) AS word_count FROM words GROUP BY ALL
"""

WORD_DOC_FREQUENCY_SQL = TRAIN_WORDS_SQL + """
SELECT doc_class, word, count(DISTINCT id) AS n_docs, count(*) AS word_count FROM words GROUP BY ALL
"""

VOCABULARY_SQL = TRAIN_WORDS_SQL + """
SELECT word, count(*) AS total_count, count(DISTINCT id) AS n_docs, count(DISTINCT doc_class) AS n_classes
FROM words GROUP BY word
"""

WORDS_UNIQUE_TO_CLASS_SQL = TRAIN_WORDS_SQL + """
SELECT word, min(doc_class) AS doc_class, count(*) AS word_count, count(DISTINCT id) AS n_docs
FROM words GROUP BY word HAVING count(DISTINCT doc_class) = 1
"""

TOP_WORDS_PER_CLASS_SQL = TRAIN_WORDS_SQL + """
, c AS (SELECT doc_class, word, count(*) AS word_count FROM words GROUP BY ALL)
SELECT doc_class, rank, word, word_count FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_class ORDER BY word_count DESC, word) AS rank FROM c
) WHERE rank <= 20
"""

CLASS_TOTALS_SQL = TRAIN_WORDS_SQL + """
, per_doc AS (SELECT doc_class, count(*) AS n_docs, sum(len(tokens)) AS n_tokens
              FROM docs JOIN toks USING (id) GROUP BY doc_class),
per_word AS (SELECT doc_class, count(DISTINCT word) AS n_words FROM words GROUP BY doc_class)
SELECT doc_class, n_docs, n_tokens, coalesce(n_words, 0) AS n_words FROM per_doc LEFT JOIN per_word USING (doc_class)
"""

CLASS_LENGTH_SUMMARY_SQL = TRAIN_WORDS_SQL + """
, l AS (SELECT doc_class, len(tokens) AS n FROM docs JOIN toks USING (id))
SELECT doc_class, count(*) AS n_docs, min(n) AS min_tokens, max(n) AS max_tokens,
       avg(n) AS mean_tokens, quantile_disc(n, 0.5) AS median_tokens
FROM l GROUP BY doc_class
"""

TEXT_ENCODING_ISSUES_SQL = TRAIN_WORDS_SQL + """
, flags AS (
  SELECT id, doc_class, try(decode(content)) IS NULL AS malformed,
         substr(hex(content), 1, 6) = 'EFBBBF' AS has_bom, text,
         len(regexp_extract_all(regexp_replace(hex(content), '(..)', '\\1 ', 'g'), 'EF BF BD ')) AS genuine
  FROM docs JOIN decoded USING (id)
)
SELECT id AS path, doc_class, malformed, has_bom,
       CASE WHEN malformed THEN length(text) - length(replace(text, chr(65533), '')) - genuine ELSE 0 END AS n_replaced
FROM flags WHERE malformed OR has_bom
"""
