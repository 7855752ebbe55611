"""Mixing sources to target weights by a low-discrepancy schedule.

A source gives its target to the word: its shuffled documents in full as often as they
fit, then the first of them again. The mix is a row of slots, which decide only the
order. Multiples of the golden ratio, taken modulo 1, visit the unit interval evenly;
the source whose share of the interval a slot's point falls in fills that slot. So
every stretch of the mix, not only the whole, keeps close to the targets. What a source
gives is cut into as many equal blocks as it has slots, which take them in order. A
source too small for a slot of its own joins another's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuskit.llm.positions import with_start
from corpuskit.llm.storage import saved
from corpuskit.llm.texts import free_name
from corpuskit.sources.tables import read_table

WEIGHTS = (5, 2, 1)
#: Times that a source may be used in full.
MAX_PASSES = 3
#: Slots of a mix at most. Larger inputs have larger blocks, not other amounts.
SLOTS = 1 << 20
#: Slots at most where every task holds the schedule, some 40 bytes each.
SHARED_SLOTS = 1 << 18
#: Leading bits of the shuffled order at whose steps the words before a document are known exactly.
MARK_BITS = 12
GOLDEN = 0.6180339887498949
#: Cells of the unit interval by which slots find their source.
CELLS = 1024
WHITE_SPACE = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    inner = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(inner) > 0, F.size(F.split(inner, r"[ \t-\r]+"))).otherwise(0).cast("long")


def shuffle_key(doc_id: Column) -> Column:
    """Place of a document in the shuffled order of its source, the same in every run."""
    return F.xxhash64(doc_id, F.lit("mix"))


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, passes: int = MAX_PASSES) -> DataFrame:
    """How many words the mix should take from each source: (source, source_size, target).

    ``sized`` has source (a struct, so that null is a source like any other) and
    size. Sources by code point, null last, weigh ``weights`` in turn and share all
    words. None gives more than ``passes`` times its size; what it can't give goes to
    the others by weight. With sources ordered by how soon they are used up, the
    level that the others reach is the highest found along that order.
    """
    name = F.col("source.source").asc_nulls_last()
    place = F.row_number().over(Window.orderBy(name)) - 1
    weight = F.get(F.array(*map(F.lit, weights)), place % len(weights)).cast("double")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    order = Window.orderBy(F.col("source_size") / F.col("weight"), name)
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - passes * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    levels = sources.withColumn("level", left / F.sum("weight").over(rest))
    level = F.max("level").over(everything) * F.col("weight")
    target = F.least(passes * F.col("source_size").cast("double"), level)
    return levels.select("source", "source_size", target.alias("target"))


def schedule(spark: SparkSession, targets: DataFrame, slots: int) -> DataFrame:
    """The source of every slot and the slot's rank among that source's: (slot, source, rank)."""
    running = F.sum("target").over(Window.orderBy("source").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("target").over(Window.partitionBy())
    shares = targets.where("target > 0").select("source", (running / total).alias("to"), (F.col("target") / total).alias("share"))
    ends = shares.withColumn("from", F.coalesce(F.lag("to").over(Window.orderBy("source")), F.lit(0.0)))
    cells = F.sequence(F.floor(F.col("from") * CELLS), F.least(F.floor(F.col("to") * CELLS), F.lit(CELLS - 1)))
    ends = ends.select("source", "from", "to", F.explode(cells).alias("cell"))
    points = spark.range(slots).select(F.col("id").alias("slot"), ((F.col("id") + 0.5) * GOLDEN % 1).alias("point"))
    placed = points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(ends, "cell")
    placed = placed.where((F.col("point") >= F.col("from")) & (F.col("point") < F.col("to")))
    rank = F.row_number().over(Window.partitionBy("source").orderBy("slot")) - 1
    return placed.select("slot", "source", rank.cast("long").alias("rank"))


def planned(docs: DataFrame, weights: Sequence[float], passes: int, slots: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The documents' sizes and places, what each source gives and how fast its slots use
    it up, and the schedule."""
    spark = docs.sparkSession
    sized = saved(
        docs.select(
            "doc_id", F.struct("source").alias("source"), word_count(F.col("text")).alias("size"), shuffle_key(F.col("doc_id")).alias("key")
        ),
        "sizes",
    )
    total = sized.agg(F.sum("size")).first()[0] or 0
    block = max(1, -(-total // slots))
    targets = saved(source_targets(sized, weights, passes), "targets")
    n_slots = -(-total // block)
    plan = saved(schedule(spark, targets, n_slots), "schedule")
    place = F.row_number().over(Window.orderBy("source")) - 0.5
    used = (
        targets.join(plan.groupBy("source").agg(F.count("*").alias("slots")), "source", "left")
        .withColumn("words", F.round("target").cast("long"))
        .withColumn("full", F.coalesce(F.expr("words div nullif(source_size, 0)"), F.lit(0)))
        .withColumn("part", F.col("words") - F.col("full") * F.col("source_size"))
        .withColumn("pace", F.coalesce("slots", F.lit(1)) / F.greatest("words", F.lit(1)))
        .withColumn("shared_slot", F.floor(place * GOLDEN % 1 * n_slots))
    )
    return sized, used, plan


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, passes: int = MAX_PASSES, slots: int = SLOTS) -> DataFrame:
    """What the mix takes of every document.

    ``docs`` has doc_id, text and source. Returns one row per input row: doc_id,
    source (a struct), size in words, source_size, target of the source, taken (words,
    repeats counted), key and copies (times that its first word is taken), and
    first_slot (where that happens first; null if never).
    """
    return taken_words(*planned(docs, weights, passes, slots))


def taken_words(sized: DataFrame, used: DataFrame, plan: DataFrame) -> DataFrame:
    placed = with_start(sized, "source", "key", "size", facts=used)
    rest = F.least(F.greatest(F.col("part") - F.col("start"), F.lit(0)), F.col("size"))
    copies = F.col("full") + (F.col("start") < F.col("part")).cast("long")
    # Wordless documents at the very end belong to the last block.
    at = F.when(copies > 0, F.least(F.col("start"), F.col("words") - 1)).otherwise(F.col("start"))
    taken = placed.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("full") * F.col("size") + rest).alias("taken"),
        "key",
        copies.alias("copies"),
        F.floor(at * F.col("pace")).alias("rank"),
        "shared_slot",
    )
    first_slot = F.when(F.col("copies") > 0, F.coalesce("slot", "shared_slot"))
    return taken.join(plan, ["source", "rank"], "left").withColumn("first_slot", first_slot).drop("rank", "slot", "shared_slot")


def document_mix(spark, sf_dir: str) -> DataFrame:
    """The mix over all ``documents``: one row each with doc_id, size, source_size,
    target, taken and first_slot. Every run gives the same rows."""
    taken = mix(read_table(spark, sf_dir, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "first_slot")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, passes: int = MAX_PASSES) -> DataFrame:
    """``docs`` as often as the mix takes them, whole and in its order; columns unchanged.

    A document comes once for every time that its first word is taken. Within a
    source, that is one more time up to a certain place in the shuffled order, so
    only these places are joined to the texts, not a row for each document. Every copy
    goes to the slot of its source that the words before it lead to. Those are known at
    4,096 marks in the order and interpolated between them. The rows are sorted by slot
    over all partitions. That moves the texts once, and once more if there are too many
    sources for their marks to be broadcast.
    """
    sized, used, plan = planned(docs, weights, passes, SHARED_SLOTS)
    source, most, least, last, whole, slot, rank, pace, spare, key, mark, before, words = (
        free_name(docs, c)
        for c in ("mix_source", "most", "least", "last", "source_words", "slot", "rank", "pace", "spare", "key", "mark", "before", "words")
    )
    step = lambda k: F.shiftright(k, 64 - MARK_BITS)
    marks = sized.groupBy("source", step("key").alias(mark)).agg(F.sum("size").alias(words))
    earlier = Window.partitionBy("source").orderBy(mark).rowsBetween(Window.unboundedPreceding, -1)
    marks = marks.withColumn(before, F.coalesce(F.sum(words).over(earlier), F.lit(0)))
    last_keys = taken_words(sized, used, plan).groupBy("source", "copies").agg(F.max("key").alias("key"))
    limits = last_keys.groupBy("source").agg(F.max("copies").alias(most), F.min("copies").alias(least), F.max_by("key", "copies").alias(last))
    speed = used.select("source", F.col("source_size").alias(whole), F.col("pace").alias(pace), F.col("shared_slot").alias(spare))
    limits = saved(marks.join(limits, "source").join(speed, "source").withColumnRenamed("source", source), "limits")
    slots = F.broadcast(plan.select(F.col("source").alias(source), F.col("rank").alias(rank), F.col("slot").alias(slot)))
    copies = F.when(F.col(key) <= F.col(last), F.col(most)).otherwise(F.col(least)).cast("int")
    within = (F.col(key) - F.shiftleft(mark, 64 - MARK_BITS)) / 2.0 ** (64 - MARK_BITS)
    at = F.col(before) + within * F.col(words)
    times = F.filter(F.sequence(F.lit(0), copies), lambda c: c < copies)
    repeated = (
        docs.withColumn(source, F.struct("source"))
        .withColumn(key, shuffle_key(docs["doc_id"]))
        .withColumn(mark, step(key))
        .join(limits, [source, mark])
        .withColumn(rank, F.explode(F.transform(times, lambda c: F.floor((c * F.col(whole) + at) * F.col(pace)))))
        .join(slots, [source, rank], "left")
        .withColumn(slot, F.coalesce(slot, spare))
    )
    ordered = repeated.repartitionByRange(slot, key).sortWithinPartitions(slot, key)
    return ordered.select([F.col(c) for c in docs.columns])
