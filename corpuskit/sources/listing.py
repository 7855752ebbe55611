"""The validated view of a file listing: which entries are documents.

A listing has one row per file entry (``path, modified, length, content``).
Overlapping listings repeat entries; repeated rows with the same path are
copies of one file. Every corpus job starts from :func:`accepted_files`,
which keeps the documents of the requested roots once each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuskit.functions import paths as P


def with_layout(listing: DataFrame, roots: Sequence[str], allow_loose: bool = True) -> DataFrame:
    """Adds ``split``, ``doc_class``, ``file_name`` and ``reason`` (NULL when
    the entry is a document) for entries under one of ``roots``; rows outside
    every root are dropped."""
    lay = P.layout("path", roots)
    return (
        listing.withColumn("_lay", lay)
        .where(F.col("_lay.root").isNotNull())
        .withColumn("split", F.col("_lay.split"))
        .withColumn("doc_class", P.doc_class(F.col("_lay")))
        .withColumn("file_name", F.col("_lay.file_name"))
        .withColumn("reason", P.reject_reason(F.col("_lay"), "content", allow_loose))
        .drop("_lay")
    )


def accepted_entries(
    listing: DataFrame,
    roots: Sequence[str] = (P.TRAIN_ROOT,),
    allow_loose: bool = True,
    also: Sequence[str] = (),
) -> DataFrame:
    """Accepted entries under ``roots`` with repeated entries still present.

    ``also`` names further columns of the listing to keep.

    For statistics that repeats cannot change (distinct words, the largest
    file), this avoids the de-duplicating shuffle entirely.
    """
    laid = with_layout(listing, roots, allow_loose)
    return laid.where(F.col("reason").isNull() & F.col("content").isNotNull()).select(
        "path", "split", "doc_class", "file_name", "modified", "length", "content", *also
    )


def accepted_files(
    listing: DataFrame,
    roots: Sequence[str] = (P.TRAIN_ROOT,),
    allow_loose: bool = True,
) -> DataFrame:
    """Accepted documents under ``roots``, one row per distinct path.

    Columns: ``path, split, doc_class, file_name, modified, length, content``.

    The acceptance test is a row-level filter that runs before the one
    shuffle that removes repeated entries; the shuffle is keyed by ``path``,
    so everything downstream that groups by document (per-file word counts)
    reuses its partitioning. Repeats are first collapsed inside each map
    task, so a path repeated very many times never reaches one reducer more
    than once per input partition. Columns the caller never uses are pruned,
    but ``content`` is always read, since it is tested for NULL.
    """
    return accepted_entries(listing, roots, allow_loose).dropDuplicates(["path"])


def distinct_paths(entries: DataFrame) -> DataFrame:
    """One row per path of entries derived from the listing.

    Repeated entries are identical rows, so any value computed from one
    (a digest, a token count, a flag) is the same for all its copies. Jobs
    that only need such values compute them on the entries and de-duplicate
    afterwards: the shuffle then moves those values instead of file bytes.
    """
    return entries.dropDuplicates(["path"])


def rejected_entries(listing: DataFrame, roots: Sequence[str] = P.BOTH_ROOTS) -> DataFrame:
    """Entries under ``roots`` that are not documents, one row per distinct
    path, with the first reason that applies (``nested``, ``hidden``,
    ``partial``, ``unreadable``) and the listed length."""
    laid = with_layout(listing, roots, allow_loose=True)
    return (
        laid.where(F.col("reason").isNotNull())
        .select("path", "reason", "length")
        .dropDuplicates(["path"])
    )


def paths_outside(listing: DataFrame, roots: Sequence[str]) -> DataFrame:
    """Listed paths that lie under none of ``roots``."""
    return listing.where(P.root_of("path", roots).isNull()).select("path")
