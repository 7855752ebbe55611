"""Reading class-per-directory trees of small files, one row per file.

``binaryFile`` reads each file whole, in parallel, bin-packing small files
into tasks. It silently drops zero-length files, yet an empty file is a
document (it counts once, with one empty token), so they are restored from
the scan's own file index: the index is already held by the driver for
planning, and only paths missing from the scanned ``path`` column come back,
as rows with empty content. ``keep_empty=False`` skips that for trees where
empty files do not matter.

Hidden entries (``.x``, ``_x``) and half-copied ``*._COPYING_`` files are
never listed by Spark's file index, matching the packing rules.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.sinks import store
from corpuskit.sources.listing import accepted_files

#: Bytes that opening a file counts for when files are dealt out to tasks. Spark's own 4 MB
#: give a task some 30 files, so that a tree of small files needs a task for every 30.
OPEN_COST = 1 << 16


def _small_files_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark``, except that its scans put many small files in a task."""
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            own.conf.set(key, value)
    own.conf.set("spark.sql.files.openCostInBytes", str(OPEN_COST))
    return own


def _listed(raw: DataFrame) -> pa.Table:
    """The file index of a scan, fetched in one piece: file by file it takes longer than the scan."""
    names = raw.sparkSession._jvm.org.apache.hadoop.util.StringUtils.join("\n", raw._jdf.inputFiles())
    return pa.table({"raw": pa.array(names.split("\n") if names else [], pa.string())})


def _uri(raw):
    """Index paths are percent-encoded ``file:///`` URIs; scanned paths are
    plain ``file:/`` URIs. Bring the former to the latter form ('+' stays)."""
    no_authority = F.regexp_replace(raw, "^([a-zA-Z][a-zA-Z0-9+.-]*):///", "$1:/")
    return F.url_decode(F.replace(no_authority, F.lit("+"), F.lit("%2B")))


def scan_whole_files(
    spark: SparkSession, paths: str | Sequence[str], recursive: bool = True, keep_empty: bool = True
) -> DataFrame:
    """Every file under ``paths`` as ``path, modified, length, content``."""
    reader = _small_files_session(spark).read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    raw = reader.load(paths if isinstance(paths, str) else list(paths))
    files = raw.select(
        "path", F.col("modificationTime").alias("modified"), F.col("length").cast("long"), "content"
    )
    if not keep_empty:
        return spark.createDataFrame([], files.schema).unionByName(files)
    index = spark.createDataFrame(_listed(raw)).select(_uri("raw").alias("path"))
    empty = index.join(files.select("path"), "path", "left_anti").select(
        "path",
        F.lit(None).cast("timestamp").alias("modified"),
        F.lit(0).cast("long").alias("length"),
        F.unhex(F.lit("")).alias("content"),
    )
    return empty.unionByName(files).select(files.columns)


def scan_class_dirs(spark: SparkSession, root: str, keep_empty: bool = True) -> DataFrame:
    """Accepted files of a corpus root directory as ``doc_class, path, content``.

    The class is the parent directory's name, or the root's own name for a
    file directly under it; deeper files are ignored.
    """
    root_uri = store.qualify(spark, root).rstrip("/")
    files = scan_whole_files(spark, root_uri, recursive=True, keep_empty=keep_empty)
    return accepted_files(files, [root_uri]).select("doc_class", "path", "content")
