"""Stored file facts: right values, refreshed by what changed, and reports that need no content."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from corpuskit.plans import documents, facts, listing, packing
from corpuskit.sources.tables import corpus_files
from helpers import assert_same, rows_of
from test_edge_tables import FILES, TR, write_tables

REPORTS = {
    "rejected_entries": listing.rejected_entries,
    "corpus_manifest": listing.corpus_manifest,
    "class_split_counts": listing.class_split_counts,
    "catalog_coverage": listing.catalog_coverage,
    "group_doc_counts": listing.group_doc_counts,
    "class_merge_report": listing.class_merge_report,
    "exact_duplicate_contents": listing.exact_duplicate_contents,
    "class_length_summary": documents.class_length_summary,
    "class_storage_report": documents.class_storage_report,
    "tree_class_doc_counts": packing.tree_class_doc_counts,
}


@pytest.fixture()
def folder(scratch):
    return write_tables(os.path.join(scratch, "tables"))


def test_facts_of_every_listed_file(spark, scratch, folder):
    got = {r.path: r for r in facts.file_facts(spark, folder, f"{scratch}/facts").collect()}
    assert set(got) == {path for path, *_ in FILES}
    for path, _, content in FILES:
        assert got[path].readable == (content is not None)
        assert got[path].content_sha256 == (None if content is None else hashlib.sha256(content).hexdigest())
    assert got[f"{TR}/sci_med/1.txt"].n_tokens == 2 and got[f"{TR}/sci_med/5.txt"].n_tokens is None


def test_refresh_reads_changed_files_only(spark, scratch, folder):
    files, at = corpus_files(spark, folder), f"{scratch}/facts"
    first = rows_of(facts.refreshed(files, at))
    poison = F.raise_error(F.lit("content was read")).cast("binary")
    assert_same(rows_of(facts.refreshed(files.withColumn("content", poison), at)), first)
    # Made-up change: one file grows, one disappears, and only the first may be read.
    grown, gone = f"{TR}/sci_space/2.txt", f"{TR}/sci_med/8.txt"
    is_grown = F.col("path") == grown
    changed = files.where(F.col("path") != gone).withColumn("length", F.when(is_grown, 99).otherwise(F.col("length")).cast("bigint"))
    content = F.when(is_grown, F.encode(F.lit("one two three four"), "UTF-8")).otherwise(poison)
    got = {r.path: r for r in facts.refreshed(changed.withColumn("content", content), at).collect()}
    assert got[grown].n_tokens == 4 and gone not in got and len(got) == len({p for p, *_ in FILES}) - 1


@pytest.mark.parametrize("name", REPORTS)
def test_reports_from_facts_equal_reports_from_content(spark, scratch, folder, name):
    report, known = REPORTS[name], facts.file_facts(spark, folder, f"{scratch}/facts")
    assert_same(rows_of(report(spark, folder, facts=known)), rows_of(report(spark, folder)), name)


def test_report_from_facts_reads_no_listing(spark, scratch, folder):
    known = facts.file_facts(spark, folder, f"{scratch}/facts")
    assert not any("corpus_files" in f for f in listing.class_split_counts(spark, folder, known).inputFiles())
