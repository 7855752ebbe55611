"""Sharding along a Hilbert curve over several metadata columns.

Every column is cut into quantile bins, which makes a document a cell of a small
grid. The Hilbert curve passes through all cells one neighbour at a time, so a run of
it is narrow in every column at once, and a reader that filters on any of them can
skip most files. The run is cut into shards of equal row counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.llm.positions import with_start
from corpuskit.llm.storage import saved
from corpuskit.sources.tables import read_table

SHARDS = 8
#: Bits per column: 2 to this power bins.
BITS = 4


def trailing_ones(x: int) -> int:
    return (x & ~(x + 1)).bit_length()


def curve_steps(dims: int) -> tuple[list[int], list[int]]:
    """The curve as a state machine over one bit of every column at a time.

    A state is the corner where the curve enters a cube and the axis along which it
    leaves. Entry state * 2**dims + corner of the two lists holds the corner's place
    along the curve and the state inside it.
    """
    corners = 1 << dims
    turn = lambda x, by: (x << by % dims | x >> dims - by % dims) & corners - 1
    gray = lambda x: x ^ x >> 1
    along = {gray(x): x for x in range(corners)}
    places, states = [], []
    for entry in range(corners):
        for axis in range(dims):
            for corner in range(corners):
                at = along[turn(corner ^ entry, dims - (axis + 1) % dims)]
                inner = gray(2 * ((at - 1) // 2)) if at else 0
                heading = trailing_ones(at if at % 2 else at - 1) % dims if at else 0
                places.append(at)
                states.append((entry ^ turn(inner, axis + 1)) * dims + (axis + heading + 1) % dims)
    return places, states


def hilbert_index(bins: Sequence[Column], bits: int = BITS) -> Column:
    """Place along the curve of a cell given by one bin (0 to 2**bits - 1) per column."""
    places, states = (F.array(*map(F.lit, x)) for x in curve_steps(len(bins)))
    state, index = F.lit(0), F.lit(0)
    for bit in range(bits - 1, -1, -1):
        corner = sum((F.shiftright(b, bit).bitwiseAND(F.lit(1)) * (1 << k) for k, b in enumerate(bins)), F.lit(0))
        at = state * (1 << len(bins)) + corner
        index = index * (1 << len(bins)) + F.get(places, at)
        state = F.get(states, at)
    return index


def bin_starts(rows: DataFrame, column: str, bits: int = BITS) -> list[tuple[int, str]]:
    """The quantile bins above the lowest that hold a value of a text column, each with its first.

    Distinct values are counted and sorted whole, in ranges, so values with a long
    common start stay apart, and there may be many. Null comes before all others.
    """
    counts = rows.groupBy(column).agg(F.count("*").alias("n"))
    dealt = saved(counts.repartitionByRange(column).withColumn("range", F.spark_partition_id()), "values")
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = dealt.groupBy("range").agg(F.sum("n").alias("n"))
    total = ranges.agg(F.sum("n")).first()[0] or 1
    starts = ranges.select("range", before(Window.orderBy("range")).alias("range_start"))
    placed = dealt.withColumn("start", before(Window.partitionBy("range").orderBy(column))).join(starts, "range")
    bins = placed.select(column, F.expr(f"(range_start + start) * {1 << bits} div {total}").alias("bin"))
    return sorted(map(tuple, bins.where("bin > 0").groupBy("bin").agg(F.min(column)).collect()))


def text_bin(value: Column, starts: Sequence[tuple[int, str]]) -> Column:
    """The bin of a text, from ``bin_starts``."""
    found = F.lit(0)
    for number, first in starts:
        found = F.when(value >= F.lit(first), number).otherwise(found)
    return found


def with_cells(rows: DataFrame, texts: Sequence[str], numbers: Sequence[str], bits: int = BITS) -> DataFrame:
    """``rows`` with a column cell, the Hilbert index over quantile bins of text and number columns."""
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    edges = rows.agg(*(F.percentile_approx(c, shares).alias(c) for c in numbers)).first()
    bins = {f"{c}_bin": text_bin(F.col(c), bin_starts(rows, c, bits)) for c in texts}
    bins |= {f"{c}_bin": sum(((F.col(c) > e).cast("int") for e in edges[c] or ()), F.lit(0)) for c in numbers}
    return rows.withColumns(bins).withColumn("cell", hilbert_index([F.col(b) for b in bins], bits)).drop(*bins, *texts)


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document, with row counts at most one apart.

    ``docs`` has doc_id, text, source and lang. Returns one row per input row: doc_id,
    size (UTF-8 bytes of the text plus 1), text_crc32, cell, shard and slot (0 up
    without gaps in each shard). Source, language and size span the grid; within a
    cell, documents are ordered by a hash of id and text.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            "source",
            "lang",
            F.xxhash64("doc_id", "text").alias("key"),
            F.lit(1).alias("one"),
        ),
        "metadata",
    )
    total = max(1, rows.count())
    ranked = with_start(with_cells(rows, ["source", "lang"], ["size"]), "cell", "key", "one", across=True)
    ranked = ranked.withColumn("shard", F.expr(f"start * {shards} div {total}"))
    slot = F.col("start") - F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return ranked.select("doc_id", "size", "text_crc32", "cell", F.col("shard").cast("int").alias("shard"), slot.alias("slot"))


def document_shards(spark, sf_dir: str) -> DataFrame:
    """All ``documents`` in eight shards of equal row counts along the curve."""
    rows = shard_documents(read_table(spark, sf_dir, "documents"))
    return rows.withColumn("law", F.lit("rows")).withColumn("grown_shard", F.lit(None).cast("int"))
