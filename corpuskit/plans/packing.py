"""The packing and counting jobs and their text outputs.

* :func:`pack_corpus_tree` packs the accepted small files of a corpus root
  into one key-sorted store of ``(doc_key, content)`` records;
* the ``packed_*`` jobs count documents or words per class of a packed store,
  the class being read back from each key up to its first ``_``;
* the ``tree_*_via_pack`` jobs chain both: pack, then count from the written
  store, as separate jobs that communicate only through files.

Jobs that write take an output ``location``; by default a stable folder
under the session's shared checkpoint folder. A rerun writes a new
generation there, which replaces the earlier output once it is complete.
Document counts are written as one file by default; word counts (one line
per class and word) as key-ordered files sized by adaptive execution, or
``num_files`` of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.functions.paths import BOTH_ROOTS, TRAIN_ROOT
from corpuskit.functions.text import class_from_key, make_doc_key, source_from_key
from corpuskit.operators import counts
from corpuskit.plans.corpus_sql import ACCEPTED_FILES_SQL, DECODED_CTES_SQL, TOKENS_CTES_SQL
from corpuskit.sinks import store
from corpuskit.sinks.packed_store import files_for, write_packed_store
from corpuskit.sinks.text import read_numbered_lines, write_tsv
from corpuskit.sources.listing import accepted_files
from corpuskit.sources.packed_store import read_generation
from corpuskit.sources.tables import corpus_files, listed_files, packed_records

DOC_COUNT_FIELDS = ["doc_class", "doc_count"]
WORD_COUNT_FIELDS = ["doc_class", "word", "word_count"]


def _location(spark: SparkSession, location: str | None, job: str, tables_dir: str) -> str:
    return location or store.default_location(spark, job, tables_dir)


# ---------------------------------------------------------------------------
# packing


def packable_records(listing: DataFrame, root: str = TRAIN_ROOT) -> DataFrame:
    """Accepted files of ``root`` as keyed records: ``class_<full URI>``."""
    return accepted_files(listing, [root]).select(
        make_doc_key("doc_class", "path").alias("doc_key"), "content"
    )


def pack(
    listing: DataFrame,
    location: str,
    root: str = TRAIN_ROOT,
    num_files: int | None = None,
    input_roots: tuple[str, ...] = BOTH_ROOTS,
    fmt: str = "sequencefile",
) -> str:
    """Pack the accepted files of ``root`` into a new generation of the store
    at ``location`` (refused if it lies inside an input root); returns it.

    The store is sorted by key across its files (in the order of their part numbers).
    By default the number of files follows the listed bytes, so a large corpus is
    written by many tasks; ``num_files=1`` writes a single file.
    """
    spark = listing.sparkSession
    store.refuse_inside(spark, location, (root, *input_roots))
    return write_packed_store(packable_records(listing, root), location, num_files or files_for(listing, root), fmt)


def pack_corpus_tree(
    spark: SparkSession,
    tables_dir: str,
    location: str | None = None,
    root: str = TRAIN_ROOT,
    num_files: int | None = None,
    fmt: str = "sequencefile",
) -> DataFrame:
    """Pack a corpus root into a key-sorted store and return what was written, in key order."""
    loc = _location(spark, location, "pack_corpus_tree", tables_dir)
    gen = pack(corpus_files(spark, tables_dir), loc, root, num_files, fmt=fmt)
    return read_generation(spark, gen, fmt).orderBy("doc_key")


# ---------------------------------------------------------------------------
# counting a packed store


def packed_doc_counts(records: DataFrame) -> DataFrame:
    """Records per class read back from the key; content is never decoded."""
    return counts.doc_class_count(records.select(class_from_key("doc_key").alias("doc_class")))


def packed_word_counts(records: DataFrame, alpha_only: bool = False) -> DataFrame:
    """Token occurrences per (class read back from the key, word)."""
    with_class = records.select(class_from_key("doc_key").alias("doc_class"), "content")
    return counts.word_class_count(with_class, alpha_only=alpha_only)


def packed_class_doc_counts(
    spark: SparkSession, tables_dir: str, location: str | None = None, num_files: int = 1
) -> DataFrame:
    """Documents per class of the packed archive, also written as sorted TSV."""
    loc = _location(spark, location, "packed_class_doc_counts", tables_dir)
    result = packed_doc_counts(packed_records(spark, tables_dir))
    return _write_and_read_counts(result, loc, DOC_COUNT_FIELDS, ["doc_class"], num_files)


def packed_class_word_counts(
    spark: SparkSession, tables_dir: str, location: str | None = None, num_files: int | None = None
) -> DataFrame:
    """Word occurrences per class of the packed archive, also written as sorted TSV."""
    loc = _location(spark, location, "packed_class_word_counts", tables_dir)
    result = packed_word_counts(packed_records(spark, tables_dir))
    return _write_and_read_counts(result, loc, WORD_COUNT_FIELDS, ["doc_class", "word"], num_files)


def packed_class_word_counts_alpha(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per class keeping only purely alphabetic ASCII words."""
    return packed_word_counts(packed_records(spark, tables_dir), alpha_only=True)


def packed_records_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every packed record with the class and source path carried in its key."""
    return packed_records(spark, tables_dir).select(
        "doc_key",
        class_from_key("doc_key").alias("doc_class"),
        source_from_key("doc_key").alias("source_path"),
        F.octet_length("content").cast("long").alias("n_bytes"),
    )


def packed_record_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that cannot carry a class or that occur on several records.

    One aggregate per key counts its records and distinct contents; the
    distinct contents are counted on a 256-bit digest, so the exchange moves
    32 bytes per record instead of its content.
    """
    per_key = (
        packed_records(spark, tables_dir)
        .select("doc_key", F.sha2("content", 256).alias("_digest"))
        .groupBy("doc_key")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_distinct("_digest").alias("n_contents"),
        )
    )
    issues = F.array(
        F.when(F.instr("doc_key", "_") == 0, F.lit("no_separator")),
        F.when(F.col("doc_key").startswith("_"), F.lit("empty_class")),
        F.when((F.col("n_records") > 1) & (F.col("n_contents") == 1), F.lit("repeated_same")),
        F.when((F.col("n_records") > 1) & (F.col("n_contents") > 1), F.lit("repeated_conflict")),
    )
    return (
        per_key.select("doc_key", F.explode(issues).alias("issue"), "n_records", "n_contents")
        .where(F.col("issue").isNotNull())
        .select("doc_key", "issue", F.col("n_records").cast("long"), F.col("n_contents").cast("long"))
    )


# ---------------------------------------------------------------------------
# text output, exactly as written


def _write_and_read_counts(
    result: DataFrame, location: str, fields: list[str], order_by: list[str], num_files: int | None
) -> DataFrame:
    """Write ``result`` as sorted TSV and return the same counts.

    The text has no escapes, so names with a tab or line break can't be read back
    from it; both are made from one saved result.
    """
    counted = store.reliable_checkpoint(result)
    write_tsv(counted, location, fields, order_by, num_files)
    return counted.select(*fields)


def _lines(
    result: DataFrame,
    spark: SparkSession,
    location: str,
    fields: list[str],
    order_by: list[str],
    num_files: int | None,
) -> DataFrame:
    gen = write_tsv(result, location, fields, order_by, num_files)
    return read_numbered_lines(spark, gen)


def doc_counts_tsv(
    spark: SparkSession, tables_dir: str, location: str | None = None, num_files: int = 1
) -> DataFrame:
    """The exact lines of the per-class document count output, numbered in file order."""
    loc = _location(spark, location, "doc_counts_tsv", tables_dir)
    result = packed_doc_counts(packed_records(spark, tables_dir))
    return _lines(result, spark, loc, DOC_COUNT_FIELDS, ["doc_class"], num_files)


def word_counts_tsv(
    spark: SparkSession, tables_dir: str, location: str | None = None, num_files: int | None = None
) -> DataFrame:
    """The exact lines of the per-class word count output, numbered in file order."""
    loc = _location(spark, location, "word_counts_tsv", tables_dir)
    result = packed_word_counts(packed_records(spark, tables_dir))
    return _lines(result, spark, loc, WORD_COUNT_FIELDS, ["doc_class", "word"], num_files)


# ---------------------------------------------------------------------------
# counting straight from the tree


def tree_class_doc_counts(
    spark: SparkSession,
    tables_dir: str,
    location: str | None = None,
    root: str = TRAIN_ROOT,
    num_files: int = 1,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Accepted files per class (full directory names), also written as sorted TSV.

    With the stored ``facts`` of the files no content is read.
    """
    loc = _location(spark, location, "tree_class_doc_counts", tables_dir)
    docs = accepted_files(listed_files(spark, tables_dir, facts), [root])
    return _write_and_read_counts(counts.doc_class_count(docs), loc, DOC_COUNT_FIELDS, ["doc_class"], num_files)


def tree_class_word_counts(
    spark: SparkSession,
    tables_dir: str,
    location: str | None = None,
    root: str = TRAIN_ROOT,
    num_files: int | None = None,
) -> DataFrame:
    """Word occurrences per class (full directory names), also written as sorted TSV."""
    loc = _location(spark, location, "tree_class_word_counts", tables_dir)
    docs = accepted_files(corpus_files(spark, tables_dir), [root])
    return _write_and_read_counts(
        counts.word_class_count(docs), loc, WORD_COUNT_FIELDS, ["doc_class", "word"], num_files
    )


# ---------------------------------------------------------------------------
# the chained jobs: pack, then count from the written store


def tree_doc_counts_via_pack(
    spark: SparkSession,
    tables_dir: str,
    store_location: str | None = None,
    counts_location: str | None = None,
    root: str = TRAIN_ROOT,
    fmt: str = "parquet",
) -> DataFrame:
    """Pack the tree, then count documents per class from the written store."""
    store_loc = _location(spark, store_location, "via_pack_store", tables_dir)
    counts_loc = _location(spark, counts_location, "tree_doc_counts_via_pack", tables_dir)
    gen = pack(corpus_files(spark, tables_dir), store_loc, root, fmt=fmt)
    records = read_generation(spark, gen, fmt)
    return _write_and_read_counts(packed_doc_counts(records), counts_loc, DOC_COUNT_FIELDS, ["doc_class"], 1)


def tree_word_counts_via_pack(
    spark: SparkSession,
    tables_dir: str,
    store_location: str | None = None,
    counts_location: str | None = None,
    root: str = TRAIN_ROOT,
    fmt: str = "parquet",
) -> DataFrame:
    """Pack the tree, then count words per class from the written store."""
    store_loc = _location(spark, store_location, "via_pack_store", tables_dir)
    counts_loc = _location(spark, counts_location, "tree_word_counts_via_pack", tables_dir)
    gen = pack(corpus_files(spark, tables_dir), store_loc, root, fmt=fmt)
    records = read_generation(spark, gen, fmt)
    return _write_and_read_counts(
        packed_word_counts(records), counts_loc, WORD_COUNT_FIELDS, ["doc_class", "word"], None
    )


# ---------------------------------------------------------------------------
# packing into containers of a target size


def pack_into_sized_containers(
    spark: SparkSession,
    tables_dir: str,
    location: str | None = None,
    target_bytes: int = 64 * 1024 * 1024,
    root: str = TRAIN_ROOT,
    fmt: str = "sequencefile",
) -> DataFrame:
    """Pack a root into about ``total bytes / target_bytes`` containers.

    The container count comes from one aggregate over the listed lengths (no
    content is read for it); a range exchange on ``doc_key`` then gives each
    container one contiguous key range, so containers read in name order are
    globally sorted. Returns one row per container: its file name, key range,
    records and bytes.
    """
    loc = _location(spark, location, "pack_into_sized_containers", tables_dir)
    listing = corpus_files(spark, tables_dir)
    store.refuse_inside(spark, loc, (root, *BOTH_ROOTS))
    records = packable_records(listing, root)
    total = accepted_files(listing, [root]).agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    n = max(1, -(-int(total) // int(target_bytes)))
    gen = write_packed_store(records, loc, n, fmt)
    written = read_generation(spark, gen, fmt).withColumn("container", F.input_file_name())
    return written.groupBy(F.regexp_extract("container", "(part-[^/]*)$", 1).alias("container")).agg(
        F.min("doc_key").alias("first_key"),
        F.max("doc_key").alias("last_key"),
        F.count(F.lit(1)).alias("n_records"),
        F.sum(F.octet_length("content")).cast("long").alias("n_bytes"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# tables registered as views under their own names.

# Documents per class of the packed archive, the class cut at the first '_'.
PACKED_CLASS_DOC_COUNTS_SQL = """
SELECT split_part(doc_key, '_', 1) AS doc_class, count(*) AS doc_count
FROM packed_records GROUP BY 1
"""

# The document count output lines, numbered in byte order of the class.
DOC_COUNTS_TSV_SQL = """
WITH c AS (SELECT split_part(doc_key, '_', 1) AS doc_class, count(*) AS n FROM packed_records GROUP BY 1)
SELECT row_number() OVER (ORDER BY doc_class) AS pos, doc_class || chr(9) || n AS line FROM c
"""

PACKED_RECORDS_LABELLED_SQL = """
SELECT doc_key, split_part(doc_key, '_', 1) AS doc_class,
       CASE WHEN strpos(doc_key, '_') > 0 THEN substr(doc_key, strpos(doc_key, '_') + 1) END AS source_path,
       octet_length(content) AS n_bytes
FROM packed_records
"""

PACKED_RECORD_ISSUES_SQL = """
WITH k AS (
  SELECT doc_key, count(*) AS n_records, count(DISTINCT content) AS n_contents FROM packed_records GROUP BY doc_key
), issues AS (
  SELECT doc_key, 'no_separator' AS issue, n_records, n_contents FROM k WHERE strpos(doc_key, '_') = 0
  UNION ALL SELECT doc_key, 'empty_class', n_records, n_contents FROM k WHERE starts_with(doc_key, '_')
  UNION ALL SELECT doc_key, 'repeated_same', n_records, n_contents FROM k WHERE n_records > 1 AND n_contents = 1
  UNION ALL SELECT doc_key, 'repeated_conflict', n_records, n_contents FROM k WHERE n_records > 1 AND n_contents > 1
)
SELECT * FROM issues
"""

# Accepted training files per class, full directory names as classes.
TREE_CLASS_DOC_COUNTS_SQL = ACCEPTED_FILES_SQL + """
SELECT doc_class, count(*) AS doc_count FROM accepted WHERE split = 'train' GROUP BY doc_class
"""

# The same files counted after packing: the class is cut at its first '_'.
TREE_DOC_COUNTS_VIA_PACK_SQL = ACCEPTED_FILES_SQL + """
SELECT split_part(doc_class || '_' || path, '_', 1) AS doc_class, count(*) AS doc_count
FROM accepted WHERE split = 'train' GROUP BY 1
"""

# The packed records of the accepted training files.
PACK_CORPUS_TREE_SQL = ACCEPTED_FILES_SQL + """
SELECT doc_class || '_' || path AS doc_key, content FROM accepted WHERE split = 'train'
"""

# Packed records decoded and tokenized: ``words(id, doc_class, word)`` with
# the class cut from the key at its first '_'.
PACKED_WORDS_SQL = """
WITH docs AS (
  SELECT row_number() OVER () AS id, split_part(doc_key, '_', 1) AS doc_class, content FROM packed_records
)
""" + DECODED_CTES_SQL + TOKENS_CTES_SQL + """
, words AS (SELECT id, doc_class, unnest(tokens) AS word FROM docs JOIN toks USING (id))
"""

PACKED_CLASS_WORD_COUNTS_SQL = PACKED_WORDS_SQL + """
SELECT doc_class, word, count(*) AS word_count FROM words GROUP BY ALL
"""

# Only two or more ASCII letters, optionally followed by one NEL, LINE
# SEPARATOR or PARAGRAPH SEPARATOR.
PACKED_CLASS_WORD_COUNTS_ALPHA_SQL = PACKED_WORDS_SQL + r"""
SELECT doc_class, word, count(*) AS word_count FROM words
WHERE regexp_full_match(word, '[A-Za-z]{2,}[\x{85}\x{2028}\x{2029}]?')
GROUP BY ALL
"""

WORD_COUNTS_TSV_SQL = PACKED_WORDS_SQL + """
, c AS (SELECT doc_class, word, count(*) AS n FROM words GROUP BY ALL)
SELECT row_number() OVER (ORDER BY doc_class, word) AS pos, doc_class || chr(9) || word || chr(9) || n AS line FROM c
"""

# Training files packed under class_path keys, counted by the class read back.
TREE_WORD_COUNTS_VIA_PACK_SQL = ACCEPTED_FILES_SQL + """
, docs AS (
  SELECT path AS id, split_part(doc_class || '_' || path, '_', 1) AS doc_class, content
  FROM accepted WHERE split = 'train'
)
""" + DECODED_CTES_SQL + TOKENS_CTES_SQL + """
SELECT doc_class, word, count(*) AS word_count
FROM (SELECT doc_class, unnest(tokens) AS word FROM docs JOIN toks USING (id)) GROUP BY ALL
"""
