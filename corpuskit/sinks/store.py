"""Output locations that are replaced only once new output is complete.

Every job writes into a *generation*: a fresh sub-directory
``<location>/gen-<microseconds>-<random>`` that no earlier run touched. A
generation counts only once its ``_SUCCESS`` marker exists, which Hadoop's
output committer writes after every task has committed, so readers never see
a half-written result and a failed or interrupted run leaves the previous
output in force. The newest committed generation *is* the output; a rerun
therefore replaces earlier output without deleting anything. Old generations
stay until an operator prunes them.

Paths go through Hadoop's ``FileSystem`` (via the session's JVM), so the same
code works on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

GENERATION_PREFIX = "gen-"
SUCCESS_MARKER = "_SUCCESS"


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs_and_path(spark: SparkSession, location: str):
    jvm = _jvm(spark)
    p = jvm.org.apache.hadoop.fs.Path(location)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def qualify(spark: SparkSession, location: str) -> str:
    """Fully qualified URI of a location (``/tmp/x`` -> ``file:/tmp/x``)."""
    fs, p = _fs_and_path(spark, location)
    return str(fs.makeQualified(p).toString())


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for intermediate and default outputs.

    Taken from ``spark.checkpoint.dir``, the folder the cluster shares for
    checkpoints. Only a local-mode session without that setting falls back to
    a fresh local temporary folder (and records it as the checkpoint folder).
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="corpuskit-")
        sc.setCheckpointDir(local)
        return local
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df`` materialised in the shared checkpoint folder, lineage cut.

    Used where one intermediate result feeds several later steps; executors
    lost afterwards do not force its recomputation.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(scratch_root(spark))
    return df.checkpoint(eager=True)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later steps start from files that outlive any executor. Unlike a checkpoint,
    the result keeps no partitioning, so a join on it shuffles both sides and
    adaptive execution can split the keys that hold very many rows.
    """
    spark = df.sparkSession
    path = f"{scratch_root(spark)}/corpuskit/saved/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def default_location(spark: SparkSession, job: str, *parts: str) -> str:
    """A stable default output location for ``job`` under the shared folder.

    ``parts`` (typically the input folder) are folded into a short digest so
    different inputs do not share one output location.
    """
    digest = hashlib.sha1("\x00".join(parts).encode("utf-8")).hexdigest()[:12]
    return f"{scratch_root(spark)}/corpuskit/{job}-{digest}"


def refuse_inside(spark: SparkSession, location: str, roots: Sequence[str]) -> None:
    """Raise if ``location`` lies inside (or is) one of the input ``roots``."""
    loc = qualify(spark, location).rstrip("/")
    for root in roots:
        r = root.rstrip("/")
        candidates = {r}
        try:
            candidates.add(qualify(spark, r).rstrip("/"))
        except Exception:
            pass
        for c in candidates:
            if loc == c or loc.startswith(c + "/"):
                raise ValueError(f"output location {location!r} lies inside input root {root!r}")


def new_generation(spark: SparkSession, location: str) -> str:
    """A fresh, not yet existing generation directory under ``location``."""
    stamp = int(time.time() * 1_000_000)
    name = f"{GENERATION_PREFIX}{stamp:020d}-{uuid.uuid4().hex[:8]}"
    return f"{location.rstrip('/')}/{name}"


def committed_generations(spark: SparkSession, location: str, first: str = "") -> list[str]:
    """Committed generations under ``location``, oldest first, from the name ``first`` on."""
    fs, p = _fs_and_path(spark, location)
    if not fs.exists(p):
        return []
    jvm = _jvm(spark)
    names = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(GENERATION_PREFIX) and name >= first:
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), SUCCESS_MARKER)):
                names.append(name)
    return [f"{location.rstrip('/')}/{n}" for n in sorted(names)]


def latest_generation(spark: SparkSession, location: str) -> str:
    """The newest committed generation, i.e. the current output at ``location``."""
    gens = committed_generations(spark, location)
    if not gens:
        raise FileNotFoundError(f"no committed output under {location!r}")
    return gens[-1]


def exists(spark: SparkSession, location: str) -> bool:
    fs, p = _fs_and_path(spark, location)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, location: str) -> bool:
    fs, p = _fs_and_path(spark, location)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def file_version(spark: SparkSession, location: str) -> str:
    """Length and modification time of a file; empty for a folder, which grows by new files."""
    fs, p = _fs_and_path(spark, location)
    status = fs.getFileStatus(p)
    return "" if status.isDirectory() else f"{status.getLen()}-{status.getModificationTime()}"


def table_version(spark: SparkSession, location: str) -> str:
    """Changes whenever a file of a table is added, removed or replaced."""
    fs, p = _fs_and_path(spark, location)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()


def list_files(spark: SparkSession, directory: str) -> list[str]:
    """Data files (not ``_``/``.`` entries) directly in ``directory``, by name."""
    fs, p = _fs_and_path(spark, directory)
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")):
            out.append(str(st.getPath().toString()))
    return sorted(out, key=lambda s: os.path.basename(s))


def commit(spark: SparkSession, generation: str) -> None:
    """Mark a generation that several writes have filled as complete."""
    fs, p = _fs_and_path(spark, f"{generation}/{SUCCESS_MARKER}")
    fs.create(p).close()
