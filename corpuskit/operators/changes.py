"""Applying the change stream of the corpus roots to a stored file listing.

A change is ``put`` (create or replace a file with new bytes) or ``delete``.
Per path the winning change is the one with the latest ``changed_at``, ties
going to the larger ``change_id``; it applies when the path is not listed or
the change happened after the listed ``modified`` time. Applying is a pure
function of (listing, set of changes): re-applying the same changes, or
applying them in another arrival order, gives the same tree.

The merge needs no join. Listing rows and change rows are put in one
relation with a *version* ``(time, is_listing, change_id)`` and each path
keeps its greatest version: a listed file outranks a change at the same
instant, a later change outranks both. This is a single aggregation keyed by
``path`` whose partial (map-side) step already collapses repeated rows and
repeatedly changed paths, so a hot path never reaches one reducer more than
once per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PUT = "put"
DELETE = "delete"
LISTED = "listed"


def _versioned(df: DataFrame, ts: Column, is_listing: bool, change_id: Column, kind: Column,
               modified: Column, length: Column, content: Column) -> DataFrame:
    return df.select(
        "path",
        F.struct(
            ts.alias("ts"),
            F.lit(is_listing).alias("is_listing"),
            change_id.alias("change_id"),
            kind.alias("kind"),
            modified.alias("modified"),
            length.alias("length"),
            content.alias("content"),
        ).alias("v"),
    )


def listing_versions(listing: DataFrame) -> DataFrame:
    """Listed files as versions ``(path, v)``."""
    return _versioned(
        listing, F.col("modified"), True, F.lit(None).cast("long"), F.lit(LISTED),
        F.col("modified"), F.col("length"), F.col("content"),
    )


def change_versions(changes: DataFrame) -> DataFrame:
    """Changes as versions ``(path, v)``; a put's length is its byte count."""
    return _versioned(
        changes, F.col("changed_at"), False, F.col("change_id"), F.col("change"),
        F.col("changed_at"),
        F.when(F.col("change") == PUT, F.octet_length("content").cast("long")),
        F.when(F.col("change") == PUT, F.col("content")),
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Greatest version per path: ``(path, v)``."""
    return versions.groupBy("path").agg(F.max("v").alias("v"))


def current_files(latest: DataFrame) -> DataFrame:
    """Files that exist after the winning versions are applied:
    ``path, modified, length, content`` (deleted paths have no row)."""
    return latest.where(F.col("v.kind") != DELETE).select(
        "path", "v.modified", "v.length", "v.content"
    )


def merge_changes(listing: DataFrame, changes: DataFrame) -> DataFrame:
    """The current state of every file after applying ``changes`` to ``listing``."""
    versions = listing_versions(listing).unionByName(change_versions(changes))
    return current_files(latest_versions(versions))


def winning_changes(changes: DataFrame) -> DataFrame:
    """The winning change of each changed path, as ``(path, v)``."""
    return latest_versions(change_versions(changes))


def late_changes(changes: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Changes that arrived more than ``max_delay_seconds`` after they
    happened, once per ``change_id``, with the delay in whole seconds."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("changed_at")
    return (
        changes.where(delay_us > F.lit(max_delay_seconds * 1_000_000))
        .dropDuplicates(["change_id"])
        .select(
            "change_id",
            "path",
            "change",
            "changed_at",
            "received_at",
            F.floor(delay_us / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
        )
    )


def version_history(listing: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each file with the time it was valid: ``path, valid_from, valid_to,
    content``.

    Each put, and each listed file at its modification time, starts a version that the
    path's next event ends; ``valid_to`` is null while nothing has. Events at the same time
    go by ``change_id``, the listed file last, and versions that last no time are left out.

    Only times are put in order by path; contents then join the versions that last, by
    path and change, so a path that changes all the time gathers no contents in one task.
    """
    listed = listing.dropDuplicates(["path"])
    arrived = changes.dropDuplicates(["change_id"])
    is_put = F.col("change") == PUT
    event = lambda df, time, put, change: df.select("path", F.col(time).alias("valid_from"), put.alias("is_put"), change.alias("change_id"))
    events = event(listed, "modified", F.lit(True), F.lit(None).cast("bigint")).unionByName(event(arrived, "changed_at", is_put, F.col("change_id")))
    order = Window.partitionBy("path").orderBy("valid_from", F.col("change_id").asc_nulls_last())
    versions = events.withColumn("valid_to", F.lead("valid_from").over(order)).where(
        F.col("is_put") & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    )
    columns = ["path", "valid_from", "valid_to", "content"]
    from_listing = versions.where(F.col("change_id").isNull()).join(listed.select("path", "content"), "path")
    from_changes = versions.where(F.col("change_id").isNotNull()).join(arrived.where(is_put).select("path", "change_id", "content"), ["path", "change_id"])
    return from_listing.select(columns).unionByName(from_changes.select(columns))
