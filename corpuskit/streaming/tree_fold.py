"""Keeping the corpus tree, and counts over it, current from the change stream.

The change stream is read with ``readStream`` and every micro-batch is
folded into stored state by :class:`TreeFold` (a ``foreachBatch`` function):

1. the batch's changes collapse to one winning version per path (latest
   ``changed_at``, then larger ``change_id``; repeated deliveries collapse);
2. the saved state keeps the latest change of every path changed so far; a
   touched path's version before the batch is the newer of that change and
   its listed version, and after the batch the newer of the listed version
   and the latest change including the batch;
3. the counts change by the difference: the old version's document (or
   words) is subtracted, the new one's added. Deletes and replacements
   therefore subtract.

A batch writes only its own changes and count differences, as generations named by
batch id under the job location; readers put them together. A batch replayed after
a restart finds its generation already committed and is skipped, so no change is
lost or applied twice; a batch that died half-way left no committed generation and
is simply redone. Late changes are ordered by their event time, never dropped.
:meth:`TreeFold.compact` merges the batches so far, so that readers open few files.

Per batch, what is written is proportional to the paths the batch touches. Listed
versions of touched paths come from a per-path index of the listing without file
content, written once. Word counts also need the words of listed files that a batch
replaces or brings back. A second index has them by path, in buckets by a hash of the
path, and a batch reads only the buckets of such files. The listing's content is read
once, to write that index.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.functions.paths import TRAIN_ROOT
from corpuskit.operators import changes as C
from corpuskit.operators.documents import word_bags, words
from corpuskit.sinks import store
from corpuskit.sources.listing import accepted_entries, accepted_files
from corpuskit.sources.tables import FILE_CHANGES_SCHEMA

#: Bytes of listed files whose words share a bucket of the word index, and most buckets.
#: A task sorts the words of a bucket in memory, at several times this size.
BUCKET_BYTES, MOST_BUCKETS = 64 << 20, 100_000


def read_change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change table at ``path`` as a stream: the files arriving in a folder,
    or the rows of a single file."""
    if store.is_folder(spark, path):
        directory, names = path, "*.parquet"
    else:
        directory, names = path.rsplit("/", 1)
    reader = spark.readStream.schema(FILE_CHANGES_SCHEMA).option("pathGlobFilter", names)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)


def _generation(location: str, batch_id: int) -> str:
    return f"{location}/{_generation_prefix(batch_id)}{uuid.uuid4().hex[:8]}"


def _generation_prefix(batch_id: int) -> str:
    return f"{store.GENERATION_PREFIX}{batch_id:020d}-"


def _name(generation: str) -> str:
    return generation.rsplit("/", 1)[-1]


def _is_committed(spark: SparkSession, location: str, batch_id: int) -> bool:
    prefix = _generation_prefix(batch_id)
    return any(_name(g).startswith(prefix) for g in store.committed_generations(spark, f"{location}/batches", prefix))


def _parts(spark: SparkSession, location: str, before_batch: int | None = None) -> list[str]:
    """What is stored at ``location`` for the batches before ``before_batch`` (or for
    all): the newest compacted part, if any, and the batches that came after it.

    A compacted part is named by the first batch that it doesn't hold.
    """
    end = "~" if before_batch is None else _generation_prefix(before_batch)
    compacted = [g for g in store.committed_generations(spark, f"{location}/compacted") if _name(g)[: len(end)] <= end][-1:]
    first = _name(compacted[0]).rsplit("-", 1)[0] if compacted else ""
    return compacted + [g for g in store.committed_generations(spark, f"{location}/batches", first) if _name(g) < end]


def accepted_versions(versions: DataFrame, root: str) -> DataFrame:
    """Versions that are accepted files of ``root``: ``path, doc_class, content``."""
    return accepted_entries(C.current_files(versions), [root]).select("path", "doc_class", "content")


def readable() -> Column:
    """Stands for content that is only tested for being there: empty bytes, or NULL."""
    return F.when(F.col("content").isNotNull(), F.unhex(F.lit("")))


def bucket_of(path: str, buckets: int) -> Column:
    """Bucket of the word index that holds the words of a path."""
    return F.pmod(F.xxhash64(path), F.lit(buckets)).cast("int")


class TreeFold:
    """``foreachBatch`` function folding changes into tree state and counts.

    ``counts`` is ``None`` (tree state only), ``"docs"`` (documents per
    class) or ``"words"`` (word occurrences per class). With ``"docs"`` the state
    holds no file bytes.
    """

    def __init__(self, listing: DataFrame, location: str, root: str = TRAIN_ROOT, counts: str | None = None):
        if counts not in (None, "docs", "words"):
            raise ValueError("counts must be None, 'docs' or 'words'")
        self.listing = listing
        self.location = location.rstrip("/")
        self.root = root
        self.counts = counts
        self.state_location = f"{self.location}/state"
        self.counts_location = f"{self.location}/counts-{counts}" if counts else None

    # -- counts -------------------------------------------------------------

    def _count(self, versions: DataFrame, sign: int) -> DataFrame:
        """What these versions add to the counts (``sign`` 1) or take away (-1).

        Of listed files only documents are counted here, since their words aren't at hand.
        """
        if self.counts == "docs":
            docs = accepted_versions(versions, self.root)
        else:
            docs = words(accepted_versions(versions.where(~F.col("v.is_listing")), self.root), ["doc_class"])
        return docs.groupBy(*self._keys()).agg((F.count(F.lit(1)) * sign).alias("n"))

    def _keys(self) -> list[str]:
        return ["doc_class"] if self.counts == "docs" else ["doc_class", "word"]

    def _listing_index(self, spark: SparkSession) -> DataFrame:
        """The stored listing's versions with content reduced to a marker.

        ``path`` plus the version fields, content replaced by empty bytes
        (readable) or NULL (unreadable): all that acceptance and document
        counts need. Written once under the job location and reused by every
        micro-batch, so looking up a touched path's listed version reads this
        small table rather than the listing's file content.
        """
        loc = f"{self.location}/listing-index"
        written = store.committed_generations(spark, loc)
        if not written:
            index = C.latest_versions(C.listing_versions(self.listing.withColumn("content", readable())))
            written = [store.new_generation(spark, loc)]
            index.write.parquet(written[0])
        return spark.read.parquet(written[-1])

    def _word_index(self, spark: SparkSession) -> tuple[DataFrame, int]:
        """Words of each accepted listed file (``path, doc_class, bucket, word, n``), and the
        number of buckets they are stored in; written once under the job location, in one
        row for each file."""
        loc = f"{self.location}/word-bags"
        written = store.committed_generations(spark, loc)
        if not written:
            size = self.listing.agg(F.sum("length")).first()[0] or 0
            buckets = min(MOST_BUCKETS, 8 + size // BUCKET_BYTES)
            docs = accepted_files(self.listing, [self.root])
            index = word_bags(docs).withColumn("bucket", bucket_of("path", buckets))
            written = [f"{store.new_generation(spark, loc)}-{buckets}"]
            index.repartition(buckets, "bucket").sortWithinPartitions("bucket", "path").write.partitionBy("bucket").parquet(written[0])
        schema = "path string, doc_class string, bag array<struct<word:string,word_count:bigint>>, bucket int"
        index = spark.read.schema(schema).parquet(written[-1]).select("path", "doc_class", "bucket", F.inline("bag"))
        return index.withColumnRenamed("word_count", "n"), int(written[-1].rsplit("-", 1)[1])

    def _listed_words(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """What listed files add to the word counts when ``new`` versions follow ``old``
        ones, from the buckets of these files alone."""
        listed = lambda versions: accepted_versions(versions.where("v.is_listing"), self.root)
        signed = lambda versions, sign: listed(versions).select("path", F.lit(sign).alias("sign"))
        signs = signed(old, -1).unionByName(signed(new, 1)).groupBy("path").agg(F.sum("sign").alias("sign"))
        changed = store.reliable_checkpoint(signs.where("sign != 0"))
        index, buckets = self._word_index(old.sparkSession)
        needed = [r[0] for r in changed.select(bucket_of("path", buckets)).distinct().collect()]
        found = index.where(F.col("bucket").isin(needed)).join(changed, "path")
        return found.select("doc_class", "word", (F.col("n") * F.col("sign")).alias("n"))

    def initial_counts(self, spark: SparkSession) -> DataFrame:
        """Counts over the stored listing alone."""
        if self.counts == "words":
            return self._summed(self._word_index(spark)[0])
        return self._count(self._listing_index(spark), 1)

    # -- one micro-batch ----------------------------------------------------

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty() or _is_committed(spark, self.state_location, batch_id):
            return
        if self.counts == "docs":
            batch = batch.withColumn("content", readable())
        # The batch's winners are reused several times below: cut their
        # lineage once (reliable checkpoint in the shared checkpoint folder).
        winners = store.reliable_checkpoint(C.winning_changes(batch))
        # Count differences are committed before state; a batch replayed after dying
        # in between keeps them and only redoes the state.
        if self.counts and not _is_committed(spark, self.counts_location, batch_id):
            difference = self._count_difference(spark, winners, self._changes(spark, batch_id))
            difference.write.parquet(_generation(f"{self.counts_location}/batches", batch_id))
        # The state generation is written last: its commit marks the batch done.
        winners.write.parquet(_generation(f"{self.state_location}/batches", batch_id))

    def _count_difference(self, spark: SparkSession, winners: DataFrame, stored: DataFrame | None) -> DataFrame:
        """What the batch with these winning changes adds to the counts, and takes away."""
        touched = winners.select("path")
        earlier = None if stored is None else C.latest_versions(stored.join(touched, "path", "left_semi"))
        listed = self._listing_index(spark).join(touched, "path", "left_semi")
        before = listed if earlier is None else listed.unionByName(earlier)
        old, new = C.latest_versions(before), C.latest_versions(before.unionByName(winners))
        parts = self._count(old, -1).unionByName(self._count(new, 1))
        return self._summed(parts.unionByName(self._listed_words(old, new)) if self.counts == "words" else parts)

    def _summed(self, parts: DataFrame) -> DataFrame:
        return parts.groupBy(*self._keys()).agg(F.sum("n").alias("n")).where(F.col("n") != 0)

    # -- reading the results ---------------------------------------------------

    def _changes(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame | None:
        """Stored changes of all batches, or of those before one; a path may have several."""
        parts = _parts(spark, self.state_location, before_batch)
        return spark.read.parquet(*parts) if parts else None

    def current_files(self, spark: SparkSession) -> DataFrame:
        """The merged tree: stored listing overridden by the saved state."""
        base, changes = C.listing_versions(self.listing), self._changes(spark)
        return C.latest_versions(base if changes is None else base.unionByName(changes))

    def current_counts(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """Counts of the merged tree; those of the listing alone are written once."""
        if not store.committed_generations(spark, f"{self.counts_location}/compacted"):
            self.initial_counts(spark).write.parquet(_generation(f"{self.counts_location}/compacted", 0))
        return self._summed(spark.read.parquet(*_parts(spark, self.counts_location, before_batch)))

    def compact(self, spark: SparkSession, min_batches: int = 1) -> None:
        """Merge what the batches so far have stored, if they are ``min_batches`` or more.

        Not to be called while the stream runs. Earlier files stay.
        """
        batches = [g for g in _parts(spark, self.state_location) if "/batches/" in g]
        if len(batches) < min_batches:
            return
        upto = int(_name(batches[-1]).split("-")[1]) + 1
        if self.counts:
            self.current_counts(spark, upto).write.parquet(_generation(f"{self.counts_location}/compacted", upto))
        C.latest_versions(self._changes(spark, upto)).write.parquet(_generation(f"{self.state_location}/compacted", upto))


def run_fold(
    fold: TreeFold,
    changes: DataFrame,
    checkpoint: str,
    available_now: bool = True,
):
    """Start the streaming query that applies ``fold`` to ``changes``.

    With ``available_now`` the query processes everything present and stops
    (the call waits for it); otherwise the running query is returned.
    """
    writer = changes.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()
