"""Hourly counts of incoming file changes, per class and kind of change.

Windows are tumbling UTC hours of the event time ``changed_at``. A change is
counted only if it arrived (``received_at``) at most two hours after its
window's end; that rule is applied explicitly, row by row, so the result does
not depend on how the input is cut into micro-batches. Lateness is measured from
the end of a change's hour, for repeated deliveries too: the watermark follows
the window ends and closes each window two hours after it ends. Windows are emitted once, in append mode, to Spark's exactly-once file sink,
and state for closed windows (including the de-duplication state of repeated
deliveries) is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.sinks import store

#: A change made two hours after a window's end lies in an hour that ends one later.
WATERMARK = "3 hours"
LATENESS_SECONDS = 2 * 3600
WINDOW_SECONDS = 3600
COUNTS = "window_start timestamp, doc_class string, change string, n_changes bigint"


def parent_dir(path: str = "path"):
    """Name of the directory holding the file, as written."""
    return F.element_at(F.split(path, "/", -1), -2)


def window_end_us():
    """End of the UTC hour in which a change happened, in microseconds."""
    hour = F.lit(WINDOW_SECONDS * 1_000_000)
    return (F.floor(F.unix_micros("changed_at") / hour) + 1) * hour


def counted_changes(changes: DataFrame) -> DataFrame:
    """Changes that count: those received at most two hours after the end of
    their event-time hour (UTC hours from epoch seconds, whatever the
    session time zone, matching ``window``)."""
    return changes.where(F.unix_micros("received_at") <= window_end_us() + F.lit(LATENESS_SECONDS * 1_000_000))


def hourly_counts(changes: DataFrame, streaming: bool) -> DataFrame:
    """``window_start, doc_class, change, n_changes`` (distinct change ids)."""
    changes = counted_changes(changes).withColumn("window_end", F.timestamp_micros(window_end_us()))
    if streaming:
        changes = changes.withWatermark("window_end", WATERMARK).dropDuplicates(["change_id", "window_end"])
    else:
        changes = changes.dropDuplicates(["change_id"])
    counts = (
        changes.select("window_end", parent_dir().alias("doc_class"), "change")
        .groupBy("window_end", "doc_class", "change")
        .agg(F.count(F.lit(1)).alias("n_changes"))
    )
    return by_start(counts)


def by_start(counts: DataFrame) -> DataFrame:
    """Counts by ``window_end`` with the window's start instead."""
    return counts.select((F.col("window_end") - F.expr("INTERVAL 1 HOUR")).alias("window_start"), "doc_class", "change", "n_changes")


def run_hourly_counts(changes_stream: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Start the hourly count stream writing closed windows to ``output``."""
    writer = (
        hourly_counts(changes_stream, streaming=True)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
    )
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()


def emitted_and_open(spark: SparkSession, output: str, checkpoint: str) -> DataFrame:
    """Closed windows as emitted by the stream, plus the windows it still counts.

    The latter are read from the stream's saved state, which drops a window when it
    is emitted; the changes themselves aren't read again. Not to be called while the
    stream runs.
    """
    windows = spark.createDataFrame([], COUNTS)
    if store.exists(spark, f"{output.rstrip('/')}/_spark_metadata"):
        windows = windows.unionByName(spark.read.schema(COUNTS).parquet(output))
    if store.exists(spark, f"{checkpoint.rstrip('/')}/commits/0"):
        # The count is the stateful operator next to the sink, which has number 0.
        state = spark.read.format("statestore").option("operatorId", 0).load(checkpoint)
        counts = state.select("key.*", "value.count").toDF("window_end", "doc_class", "change", "n_changes")
        windows = windows.unionByName(by_start(counts))
    return windows
