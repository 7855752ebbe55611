"""Stretches of text that repeat themselves with some period, and texts without the repeats.

A run is a stretch of words in which each word equals the one a period before it. Short
and long periods are searched at different scales: the periods of one octave, from
``width`` up to twice that, are found from boundaries ``width`` words apart, since every
run long enough to count has one with ``width`` repeated words after it. A document is
cut into overlapping tiles for each octave, longer ones for longer periods, and tiles
are solved in separate tasks. Z-functions on both sides of a boundary give the exact
extent of every period there. A run that crosses tiles comes back in fragments, which
are joined by document and period.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.llm.texts import each_text, free_name

#: A run has at least LEAST_WORDS words and LEAST_PERIODS periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Distance of boundaries for the shortest periods, 1 to 15; a third of LEAST_WORDS at most.
NARROWEST = 8
#: Words of a tile without its margins: TILE_WORDS (a power of two), or TILE_WIDTHS boundaries of a wide octave.
TILE_WORDS, TILE_WIDTHS = 1 << 16, 8
#: Words that Z-functions look ahead, in widths.
AHEAD = 8
#: Tiles that are handed on together.
BATCH_BYTES = 1 << 22
TILE_COLUMNS = ["doc", "first", "start", "stop", "narrowest", "widest", "item_bytes", "words"]
TILE = "doc string, first bigint, start bigint, stop bigint, narrowest bigint, widest bigint, item_bytes bigint, words binary"
FRAGMENT = "doc string, period bigint, low bigint, high bigint"
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def doc_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Names a document by id and text, so rows that share an id but not the text stay apart."""
    return F.concat_ws(":", F.col(doc_id).cast("string"), F.hex(F.xxhash64(text)))


def tiles(n: int, tile_words: int = TILE_WORDS) -> dict[tuple[int, int, int, int], list[int]]:
    """How ``n`` words are cut: (first word, end, first boundary, end of boundaries) of each
    tile, with the octaves, named by their width, that it serves.

    A tile reaches one width back and three ahead of its boundaries, so that a run that
    goes on in the next tile overlaps what is found there.
    """
    cut: dict[tuple[int, int, int, int], list[int]] = {}
    width = NARROWEST
    while n >= LEAST_WORDS and (width <= n // LEAST_PERIODS or width == NARROWEST):
        core = max(tile_words, TILE_WIDTHS * width)
        margin = core // TILE_WIDTHS
        for start in range(0, n, core):
            stop = min(n, start + core)
            cut.setdefault((max(0, start - margin), min(n, stop + 3 * margin), start, stop), []).append(width)
        width *= 2
    return cut


def may_repeat(words: np.ndarray) -> bool:
    """Whether a run is possible: each of its words comes LEAST_PERIODS times in the
    document, so LEAST_WORDS such words must follow one another."""
    often = (np.bincount(words) >= LEAST_PERIODS)[words]
    ends = np.flatnonzero(np.diff(np.concatenate([[False], often, [False]])))
    return bool((ends[1::2] - ends[::2] >= LEAST_WORDS).any())


def explode_tiles(batches: Iterator[pa.RecordBatch], tile_words: int) -> Iterator[pa.RecordBatch]:
    """Documents that may hold runs as tiles of word numbers; equal words of a document
    have equal numbers."""
    for b in batches:
        rows, size = [], 0
        for doc, text in zip(b["doc"].to_pylist(), each_text(b["text"]), strict=True):
            words = text.split()
            numbers = dict(zip(dict.fromkeys(words), count()))
            own = np.fromiter(map(numbers.__getitem__, words), np.min_scalar_type(len(numbers)), len(words))
            cut = tiles(len(words), tile_words) if may_repeat(own) else {}
            for (lo, hi, a, z), w in cut.items():
                rows.append((doc, lo, a - lo, z - lo, w[0], w[-1], own.itemsize, own[lo:hi].tobytes()))
                size += len(rows[-1][-1])
            if size > BATCH_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], TILE_COLUMNS)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], TILE_COLUMNS)


@lru_cache(maxsize=2)
def powers(size: int) -> np.ndarray:
    """Powers of an odd number modulo 2**64."""
    return np.cumprod(np.r_[np.uint64(1), np.full(size - 1, 0x9E3779B97F4A7C15, np.uint64)])


def likely_periods(words: np.ndarray, start: int, stop: int, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Boundaries with the periods of the octave at which the next ``width`` words seem to
    come again, by a rolling hash. Equal words are never missed; the rest is sorted out later.
    """
    scale = powers(1 << max(16, int(len(words) + 1).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((words.astype(np.uint64) + np.uint64(1)) * scale[: len(words)])])
    spans = sums[width:] - sums[:-width]
    periods = np.arange(1 if width == NARROWEST else width, 2 * width)
    at = np.arange(start, min(stop, len(spans)), width)
    spans = np.concatenate([spans, np.zeros(2 * width, np.uint64)])
    again = spans[at[:, None] + periods] == spans[at][:, None] * scale[periods]
    for k in np.flatnonzero(again.any(axis=1)):
        yield int(at[k]), periods[again[k]]


def z_function(s: list[int]) -> list[int]:
    """For each place, the number of items from there on that equal those at the start."""
    n, left, right = len(s), 0, 0
    z = [0] * n
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        z[i] = k
    z[0] = n
    return z


def fragments(words: np.ndarray, start: int, stop: int, width: int) -> Iterator[tuple[int, int, int]]:
    """(period, low, high) for the periods of one octave: each word from ``low`` up to
    ``high`` equals the one a period after it, as far as the tile shows.

    Only smallest periods are given. Places found from one boundary aren't searched
    again from the next ones.
    """
    found: dict[int, list[int]] = {}
    for b, periods in likely_periods(words, start, stop, width):
        known = [b < found[q][1] and (found[q][2] or b + 2 * width <= found[q][1]) if q in found else False for q in periods.tolist()]
        periods = periods[~np.array(known)]
        if not len(periods):
            continue
        end = min(len(words), b + AHEAD * width)
        after = np.array(z_function(words[b:end].tolist())[: 2 * width])
        # A block repeated at period q is itself a repetition if a period up to q / 2 spans all of it.
        spans = np.maximum.accumulate(np.concatenate([[0], after[1:] + np.arange(1, len(after))]))
        periods = periods[periods < len(after)]
        periods = periods[(after[periods] >= width) & (spans[periods // 2] < periods + width)]
        if not len(periods):
            continue
        low, high = max(0, b - width), min(len(words), b + 2 * width)
        back = words[low:b][::-1].tolist()
        before = z_function([*back, -1, *words[low:high][::-1].tolist()])[len(back) + 1 :]
        for q in periods.tolist():
            more = before[high - b - q] if b > low else 0
            reach = b + int(after[q])
            if q in found and b - more <= found[q][1]:
                found[q][1] = max(found[q][1], reach)
            else:
                if q in found:
                    yield q, *found[q][:2]
                found[q] = [b - more, reach, False]
            found[q][2] = reach + q < end
    for q, (low, high, _) in found.items():
        yield q, low, high


def solve_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        rows = []
        for doc, first, start, stop, narrowest, widest, item, words in zip(*b.columns, strict=True):
            own, width = np.frombuffer(words.as_buffer(), f"u{item.as_py()}").astype(np.int64), narrowest.as_py()
            while width <= widest.as_py():
                for q, low, high in fragments(own, start.as_py(), stop.as_py(), width):
                    rows.append((doc.as_py(), q, first.as_py() + low, first.as_py() + high))
                width *= 2
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc", "period", "low", "high"])


def document_runs(docs: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """The runs of ``docs`` (doc, text): doc and runs, in order of start and period, for
    each document that has any.

    Words are separated by ASCII white space. A run has LEAST_WORDS words and
    LEAST_PERIODS times its smallest period at least, and no neighbouring word extends it.
    """
    cut = docs.mapInArrow(partial(explode_tiles, tile_words=tile_words), TILE).repartition("doc", "first", "widest")
    ordered = Window.partitionBy("doc", "period").orderBy("low", "high")
    seen = F.max("high").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    apart = cut.mapInArrow(solve_tiles, FRAGMENT).withColumn("apart", (F.col("low") > F.coalesce(seen, F.lit(-1))).cast("int"))
    stretches = (
        apart.withColumn("stretch", F.sum("apart").over(ordered))
        .groupBy("doc", "period", "stretch")
        .agg(F.min("low").alias("start"), (F.max("high") - F.min("low") + F.col("period")).alias("length"))
        .where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period")))
    )
    run = F.struct("start", "length", "period")
    by_start = lambda a, b: F.when((a["start"] < b["start"]) | ((a["start"] == b["start"]) & (a["period"] < b["period"])), -1).otherwise(1)
    return stretches.groupBy("doc").agg(F.array_sort(F.collect_list(run), by_start).alias("runs"))


def without_repeats(text: Column, runs: Column) -> Column:
    """The words of a text, joined by single spaces, but for those that lie in a run after
    its first period."""

    def collapse(texts: pa.Array, found: pa.Array) -> pa.Array:
        kept = []
        for t, own in zip(each_text(texts), found, strict=True):
            words, at, stay = t.split(), 0, []
            drops = sorted((r["start"] + r["period"], r["start"] + r["length"]) for r in own.as_py() or ())
            for low, high in drops:
                stay += words[at : max(at, low)]
                at = max(at, high)
            kept.append(b" ".join(stay + words[at:]).decode())
        return pa.array(kept, pa.string())

    collapse.__annotations__ = {"texts": pa.Array, "found": pa.Array, "return": pa.Array}
    return F.arrow_udf(collapse, "string").asNondeterministic()(text, runs)


def collapse_runs(docs: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """``docs`` (doc_id, text) with the columns runs and collapsed, which replace earlier
    ones of these names: the runs of the text, and the text without their repeats.

    A text without runs, a null one too, has an empty list and keeps its words. Rows that
    are alike get the same result. All other columns stay.
    """
    key = free_name(docs, "doc")
    keyed = docs.drop("runs", "collapsed").withColumn(key, doc_key())
    found = document_runs(keyed.select(F.col(key).alias("doc"), "text"), tile_words).withColumnRenamed("doc", key)
    joined = keyed.join(found.hint("shuffle_hash"), key, "left").drop(key)
    runs = F.coalesce("runs", F.array().cast(RUNS))
    return joined.withColumn("runs", runs).withColumn("collapsed", without_repeats(F.col("text"), F.col("runs")))
