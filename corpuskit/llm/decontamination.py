"""Benchmark decontamination with one Aho-Corasick automaton.

An item matches where a window of consecutive words (or the whole of a shorter
item) occurs in a document. Every full window holds a chunk of half its length
that starts at a multiple of that length in the item, so the automaton stores
these chunks only, each with the words that surround it in the items. It reads
each normalised text once; a chunk found there is extended by its surroundings, as
far as a window reaches, and counts if a window is complete. Word positions lead
back to offsets in the original text.

Tasks get the items as a broadcast of bounded size. A benchmark beyond that bound is
cut into blocks in the shared folder; documents are searched for one block at a time,
and what was found is put together per text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.llm.positions import with_start
from corpuskit.llm.storage import saved
from corpuskit.llm.texts import LOWER_WORDS, each_text, free_name, per_text
from corpuskit.sources.tables import read_table

WINDOW_WORDS = 13
#: Words of benchmark items in one automaton and one broadcast, and the longest part of
#: an item that goes to a block whole.
WORDS_AT_ONCE, PART_WORDS = 1_000_000, 100_000

MATCHES = "struct<n_words:bigint, n_hit:bigint, items:array<string>, spans:array<struct<start:int, end:int>>>"
#: What was found in a text: stretches of words (first, past the last) and names of items.
FOUND = "struct<runs:array<struct<first:int, last:int>>, items:array<string>>"


class Place(NamedTuple):
    """Where a chunk stands in items: the words around it, up to a window, and the items."""

    before: tuple[bytes, ...]
    after: tuple[bytes, ...]
    size: int
    needed: int
    items: set[str | None]


class Items:
    """Benchmark items prepared for the search."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int):
        self.automaton = ahocorasick.Automaton()
        chunks: dict[str, dict[tuple, Place]] = {}
        for name, words in items:
            needed = min(window, len(words))
            size = needed if needed < window else (window + 1) // 2
            reach = needed - size
            for at in range(0, len(words) - size + 1, size):
                before, after = tuple(words[max(0, at - reach) : at]), tuple(words[at + size : at + size + reach])
                places = chunks.setdefault(padded(words[at : at + size]), {})
                places.setdefault((before, after, needed), Place(before, after, size, needed, set())).items.add(name)
        for text, places in chunks.items():
            self.automaton.add_word(text, list(places.values()))
        if chunks:
            self.automaton.make_automaton()

    def search(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """The stretches of ``words`` inside any occurring window, and the items concerned."""
        runs, found = [], set()
        if not len(self.automaton):
            return runs, found
        text, ends = padded(words), None
        for stop, places in self.automaton.iter(text):
            ends = ends or word_ends(text)
            end = ends[stop]
            for place in places:
                first, last = end - place.size, end
                for word in reversed(place.before):
                    if not first or words[first - 1] != word:
                        break
                    first -= 1
                for word in place.after:
                    if last == len(words) or words[last] != word:
                        break
                    last += 1
                if last - first >= place.needed:
                    runs.append([first, last])
                    found |= place.items
        return merged(runs), found - {None}


def merged(runs: Iterable[Sequence[int]]) -> list[list[int]]:
    """Overlapping and touching stretches made one."""
    out: list[list[int]] = []
    for first, last in sorted(runs):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return out


def padded(words: list[bytes]) -> str:
    """Words between single spaces, one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def word_ends(text: str) -> dict[int, int]:
    """Number of words that have ended at each space of a padded text."""
    return {m.start(): k for k, m in enumerate(re.finditer(" ", text))}


def item_parts(benchmark: DataFrame, window: int) -> DataFrame:
    """Normalised texts of the items (name, the item_id as text; part; n_words).

    Long items are cut into parts that overlap by a window less one word, so every
    window lies in a part. Null and wordless texts are left out.
    """
    own = max(1, PART_WORDS - window + 1)

    def cut(texts: Iterator[bytes]) -> pa.Array:
        split = (t.translate(LOWER_WORDS).split() for t in texts)
        parts = ([b" ".join(w[i : i + own + window - 1]) for i in range(0, max(1, len(w) - window + 1), own)] if w else [] for w in split)
        return pa.array(parts, pa.list_(pa.binary()))

    items = benchmark.select(F.col("item_id").cast("string").alias("name"), "text").distinct()
    parts = items.select("name", F.explode(per_text(cut, "array<binary>")(F.col("text"))).alias("part"))
    spaces = F.octet_length("part") - F.octet_length(F.replace(F.col("part").cast("string"), F.lit(" ")))
    return parts.withColumn("n_words", (spaces + 1).cast("bigint"))


def item_blocks(benchmark: DataFrame, window: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """The parts of the items in blocks of about WORDS_AT_ONCE words, one at a time."""
    parts = saved(item_parts(benchmark, window), "benchmark")
    total = parts.agg(F.sum("n_words")).first()[0] or 0
    if total <= WORDS_AT_ONCE:
        yield [(r.name, bytes(r.part)) for r in parts.collect()]
        return
    keyed = parts.select("name", "part", "n_words", F.xxhash64("name", "part").alias("key"), F.lit(0).alias("all"))
    block = F.expr(f"start div {WORDS_AT_ONCE}").alias("block")
    placed = saved(with_start(keyed, "all", "key", "n_words").select("name", "part", block), "benchmark-blocks")
    for k in range(total // WORDS_AT_ONCE + 1):
        yield [(r.name, bytes(r.part)) for r in placed.where(F.col("block") == k).select("name", "part").collect()]


@lru_cache(maxsize=1)
def prepared(block: tuple[tuple[str | None, bytes], ...], window: int) -> Items:
    """The automaton of a block; a worker keeps the last one for its next tasks."""
    return Items(((name, text.split()) for name, text in block), window)


def searched(spark: SparkSession, block: list[tuple[str | None, bytes]], window: int, returns: str) -> Callable[[Column], Column]:
    """A column function that searches texts for a block of items; ``returns`` is MATCHES or FOUND."""
    shipped = spark.sparkContext.broadcast(tuple(block))

    def run(texts: Iterator[bytes]) -> pa.Array:
        items = prepared(shipped.value, window)
        found = ((t, *items.search(t.translate(LOWER_WORDS).split())) for t in texts)
        if returns == MATCHES:
            return pa.array([summary(*f) for f in found], MATCH_TYPE)
        return pa.array([{"runs": [{"first": a, "last": b} for a, b in runs], "items": list(names)} for _, runs, names in found], FOUND_TYPE)

    return per_text(run, returns)


def with_matches(docs: DataFrame, benchmark: DataFrame, column: str, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with what each ``text`` shares with the items of ``benchmark`` (item_id, text).

    ``column`` is a struct of n_words; n_hit, the words inside any occurring window; items,
    the ids of the items concerned as sorted strings (null ids are left out); and spans,
    the character offsets of the hit stretches in the original text. A null text has no
    words.

    A benchmark of up to WORDS_AT_ONCE words takes one pass without a shuffle. A larger
    one takes a pass for each block, which keeps only what was found by digest of the
    text; copies of a text are searched each, but their finds are stored once.
    """
    spark, blocks = docs.sparkSession, item_blocks(benchmark, window)
    block, following = next(blocks), next(blocks, None)
    if following is None:
        return docs.withColumn(column, searched(spark, block, window, MATCHES)(F.col("text")))
    digest, found = F.sha2(F.col("text"), 256), None
    for block in chain([block, following], blocks):
        finds = docs.select(digest.alias("digest"), searched(spark, block, window, FOUND)(F.col("text")).alias("found"))
        finds = saved(finds.where(F.size("found.runs") > 0).groupBy("digest").agg(F.first("found").alias("found")), "benchmark-finds")
        found = finds if found is None else found.unionByName(finds)
    gather = lambda field: F.flatten(F.collect_list(f"found.{field}")).alias(field)
    per_digest = found.groupBy("digest").agg(gather("runs"), gather("items")).select("digest", F.struct("runs", "items").alias("found"))
    key, own = free_name(docs, "digest"), free_name(docs, "found")
    joined = docs.withColumn(key, digest).join(per_digest.toDF(key, own), key, "left")
    return joined.withColumn(column, summaries(F.col("text"), F.col(own))).select(*(F.col(f"`{c}`") for c in docs.columns if c != column), column)


SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
MATCH_TYPE = pa.struct(
    [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(SPAN_TYPE))]
)
RUN_TYPE = pa.struct([("first", pa.int32()), ("last", pa.int32())])
FOUND_TYPE = pa.struct([("runs", pa.list_(RUN_TYPE)), ("items", pa.list_(pa.string()))])


def summaries(text: Column, found: Column) -> Column:
    """The result of each text from what all blocks found in it (null: nothing)."""

    def run(texts: pa.Array, finds: pa.Array) -> pa.Array:
        rows = zip(each_text(texts), finds, strict=True)
        given = ((t, f.as_py() or {"runs": [], "items": []}) for t, f in rows)
        return pa.array([summary(t, merged((r["first"], r["last"]) for r in f["runs"]), f["items"]) for t, f in given], MATCH_TYPE)

    run.__annotations__ = {"texts": pa.Array, "finds": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, MATCHES).asNondeterministic()(text, found)


def summary(text: bytes, runs: list[list[int]], items: Iterable[str]) -> dict:
    """The result row of a text, with its stretches mapped to characters."""
    clean = text.translate(LOWER_WORDS)
    if not runs:
        return {"n_words": len(clean.split()), "n_hit": 0, "items": [], "spans": []}
    places = [m.span() for m in re.finditer(rb"[^ ]+", clean)]
    chars = lambda at: len(text[:at].decode())
    return {
        "n_words": len(places),
        "n_hit": sum(b - a for a, b in runs),
        "items": sorted(set(items)),
        "spans": [{"start": chars(places[a][0]), "end": chars(places[b - 1][1])} for a, b in runs],
    }


def contaminated(matches: Column) -> Column:
    """Whether at least a twentieth of the words, and at least one, are hit."""
    return (matches["n_hit"] > 0) & (20 * matches["n_hit"] >= matches["n_words"])


def document_contamination(spark, sf_dir: str) -> DataFrame:
    """How far each document repeats benchmark items.

    One row per document: doc_id, n_words, n_hit, n_items, items_sha256 (of the
    sorted item ids joined by commas), contaminated and the hit spans.
    """
    docs, benchmark = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    m = F.col("matches")
    return with_matches(docs.select("doc_id", "text"), benchmark, "matches").select(
        "doc_id",
        m["n_words"].alias("n_words"),
        m["n_hit"].alias("n_hit"),
        F.size(m["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(m["items"], ","), 256).alias("items_sha256"),
        contaminated(m).alias("contaminated"),
        m["spans"].alias("spans"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents; columns unchanged."""
    matches = free_name(docs, "matches")
    found = with_matches(docs, benchmark, matches)
    return found.where(~contaminated(F.col(matches))).drop(matches)
