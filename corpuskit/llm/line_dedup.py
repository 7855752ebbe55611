"""Removal of lines that many documents share, kept up to date as documents come and go.

An exact table counts, for every line, the documents that hold it. Lines at or
above the limit are also in cuckoo filters, one per shard of line hashes. A
document's lines are first held against the filters, and only those that pass are
looked up in the exact table, so the result never depends on a filter's errors.
Deleting documents lowers the counts and takes lines out of the filters again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from corpuskit.llm.cuckoo import CuckooFilter
from corpuskit.llm.storage import saved
from corpuskit.llm.texts import LOWER, each_text, free_name
from corpuskit.sources.tables import read_table

MIN_DOCS, MIN_CHARS = 10, 1
SHARDS = 1024
#: Bytes of filters sent to each task. Lines of shards beyond them go straight to the exact table.
FILTER_BYTES = 32 << 20
KEPT_TYPE = "struct<n_lines:bigint, n_dropped:bigint, text:string>"


def line_hashes(text: bytes, min_chars: int) -> list[bytes | None]:
    """For each line the 128-bit hash of its key, the line without outer white space
    and with A-Z lower-cased; None if the key is too short to count."""
    keys = (line.strip().translate(LOWER) for line in text.split(b"\n"))
    return [xxh3_128_digest(k) if len(k) >= min_chars and len(k.decode()) >= min_chars else None for k in keys]


def leading(hashes: list[bytes]) -> np.ndarray:
    """The first eight bytes of each hash as an integer."""
    return np.frombuffer(b"".join(hashes), np.uint64)[::2]


def shards_of(hashes: list[bytes]) -> np.ndarray:
    """The shard of each hash, from its last bytes."""
    return (np.frombuffer(b"".join(hashes), np.uint64)[1::2] % np.uint64(SHARDS)).astype(np.int32)


def count_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """How many rows of ``docs`` hold each line: (shard, line, docs)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            held = [h for t in each_text(b["text"]) for h in {*line_hashes(t, min_chars)} - {None}]
            lines = pa.array(held, pa.binary()).value_counts()
            shards = shards_of(lines.field("values").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(shards), lines.field("values"), lines.field("counts")], ["shard", "line", "docs"]
            )

    counted = docs.select("text").mapInArrow(count, "shard int, line binary, docs bigint")
    return counted.groupBy("shard", "line").agg(F.sum("docs").alias("docs"))


def changed_counts(counts: DataFrame, added: DataFrame, removed: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The count table after some documents were added and others, counted before, removed."""
    less = count_lines(removed, min_chars).withColumn("docs", -F.col("docs"))
    changes = counts.unionByName(count_lines(added, min_chars)).unionByName(less)
    return changes.groupBy("shard", "line").agg(F.sum("docs").alias("docs")).where("docs > 0")


def no_filters(counts: DataFrame) -> DataFrame:
    """The filters of an empty collection."""
    return counts.limit(0).select("shard", F.array("line").alias("tables"))


def changed_filters(filters: DataFrame, before: DataFrame, after: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """The filters (shard, tables) after the counts changed from ``before`` to ``after``.

    Only lines that crossed ``min_docs`` are put in or taken out, each shard in
    a task of its own.
    """
    was = before.where(F.col("docs") >= min_docs).select("shard", "line", F.lit(-1).alias("step"))
    now = after.where(F.col("docs") >= min_docs).select("shard", "line", F.lit(1).alias("step"))
    crossed = was.unionByName(now).groupBy("shard", "line").agg(F.sum("step").alias("step")).where("step != 0")

    def update(old: pa.Table, changes: pa.Table) -> pa.Table:
        own = CuckooFilter(old["tables"][0].as_py() if old.num_rows else [])
        if changes.num_rows:
            lines, step = leading(changes["line"].to_pylist()), changes["step"].to_numpy()
            own.remove(lines[step < 0])
            own.add(lines[step > 0])
        shard = (old if old.num_rows else changes)["shard"][0].as_py()
        return pa.table({"shard": pa.array([shard], pa.int32()), "tables": pa.array([own.to_bytes()], pa.list_(pa.binary()))})

    return filters.groupBy("shard").cogroup(crossed.groupBy("shard")).applyInArrow(update, "shard int, tables array<binary>")


def passing_lines(docs: DataFrame, filters: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(row, line) for the lines of ``docs`` (row, text) that the filters let through.

    The smallest filters are sent to the tasks, up to FILTER_BYTES in all; the
    lines of a shard whose filter is left out all pass.
    """
    size = F.aggregate("tables", F.lit(0), lambda total, table: total + F.octet_length(table))
    sent, left, room = [], set(), FILTER_BYTES
    for shard, needs in filters.select("shard", size.alias("size")).orderBy("size", "shard").collect():
        room -= needs
        sent.append(shard) if room >= 0 else left.add(shard)
    own = dict(filters.where(F.col("shard").isin(sent)).collect()) if sent else {}
    shipped = docs.sparkSession.sparkContext.broadcast(own)

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = {shard: CuckooFilter(tables) for shard, tables in shipped.value.items()}
        for b in batches:
            held = [(row, h) for row, t in zip(b["row"].to_pylist(), each_text(b["text"]), strict=True) for h in {*line_hashes(t, min_chars)} - {None}]
            lines = [h for _, h in held]
            shards = shards_of(lines)
            passed = np.isin(shards, list(left))
            order = np.argsort(shards, kind="stable")
            keys = leading(lines)
            for part in np.split(order, np.flatnonzero(np.diff(shards[order])) + 1):
                if len(part) and (own := ready.get(int(shards[part[0]]))):
                    passed[part] = own.contains(keys[part])
            chosen = [held[k] for k in np.flatnonzero(passed)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r for r, _ in chosen], pa.int64()), pa.array([h for _, h in chosen], pa.binary())], ["row", "line"]
            )

    return docs.select("row", "text").mapInArrow(screen, "row bigint, line binary")


def without_lines(text: Column, lines: Column, min_chars: int = MIN_CHARS) -> Column:
    """The text without the lines whose hashes are in ``lines``, with its number of
    lines before and the number dropped. A null text is one empty line."""

    def run(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        totals, gone, kept = [], [], []
        for t, hashes in zip(each_text(texts), dropped, strict=True):
            rows = t.split(b"\n")
            if drop := set(hashes.as_py() or ()):
                stay = [row for row, h in zip(rows, line_hashes(t, min_chars), strict=True) if h not in drop]
            else:
                stay = rows
            totals.append(len(rows))
            gone.append(len(rows) - len(stay))
            kept.append(b"\n".join(stay).decode())
        fields = [pa.array(totals, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())]
        return pa.StructArray.from_arrays(fields, ["n_lines", "n_dropped", "text"])

    run.__annotations__ = {"texts": pa.Array, "dropped": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, KEPT_TYPE).asNondeterministic()(text, lines)


def drop_repeated_lines(
    docs: DataFrame, counts: DataFrame, filters: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """``docs`` with a column ``kept`` (n_lines, n_dropped, text): the text without the
    lines that ``counts`` has in at least ``min_docs`` documents.

    ``docs`` needs doc_id and text; an earlier column ``kept`` is replaced. Only
    hashes of the lines that pass the filters are looked up; a line in very many
    documents is one row of the exact table, and the join may split its other side.
    """
    row, lines = free_name(docs, "row"), free_name(docs, "lines")
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    passing = passing_lines(keyed.select(F.col(row).alias("row"), "text"), filters, min_chars)
    repeated = counts.where(F.col("docs") >= min_docs).select("line")
    found = passing.join(repeated, "line", "left_semi").groupBy(F.col("row").alias(row)).agg(F.collect_set("line").alias(lines))
    joined = keyed.join(found.hint("shuffle_hash"), row, "left")
    return joined.withColumn("kept", without_lines(F.col("text"), F.col(lines), min_chars)).drop(row, lines)


def document_line_dedup(spark, sf_dir: str) -> DataFrame:
    """Shared lines taken out of ``documents``.

    One row per document: doc_id, n_lines, n_dropped and kept_sha256, the digest of
    the text that stays.
    """
    docs = read_table(spark, sf_dir, "documents")
    counts = saved(count_lines(docs), "line-counts")
    filters = saved(changed_filters(no_filters(counts), counts.limit(0), counts), "line-filters")
    kept = drop_repeated_lines(docs.select("doc_id", "text"), counts, filters).select("doc_id", "kept")
    return kept.select("doc_id", "kept.n_lines", "kept.n_dropped", F.sha2("kept.text", 256).alias("kept_sha256"))
