"""Archives come back as the files they were packed from."""

from __future__ import annotations

import os

import pytest

from corpuskit.plans import restoring
from corpuskit.sinks import store

SCHEMA = "doc_key string, content binary"
# Invented records: names with odd characters, repeats, and keys that no file can have.
GOOD = {
    "sci_med_file:/a/corpus/sci_med/9 +%.txt": b"\xff\x00x",
    "a_b_file:/a_b/ü": b"",
    "_file:_file:/x/_file:/_file:": b"own",
    "d_file:/x/d/e": b"in the way",
    "e_file:/x/d/e/f": b"below",
}
BAD = ["orphan", "_x_file:/a/x/1", "x_file:/x", "x_file:/a/../x/1", "x_file:/a//x/1", "x_file:/a/x/", "x_FILE:/a/x/1", "x_y_file:/a/y/1", "xfile:/a/x/1", "_file:/a//1"]


def write_records(spark, folder: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.mode("overwrite").parquet(f"{folder}/packed_records.parquet")


def tree(root: str) -> dict[str, bytes]:
    found = {}
    for folder, _, names in os.walk(root):
        for name in names:
            if not name.endswith(".crc"):
                with open(os.path.join(folder, name), "rb") as f:
                    found[os.path.relpath(os.path.join(folder, name), root)] = f.read()
    return found


def test_bytes_and_directories_come_back(spark, scratch):
    rows = [*GOOD.items(), *list(GOOD.items())[:2], *((k, b"1") for k in BAD), ("x_file:/a/x/1", b"1"), ("x_file:/a/x/1", b"2")]
    write_records(spark, scratch, rows)
    got = restoring.restore_packed_archive(spark, scratch, f"{scratch}/out").collect()
    assert {f"{r.doc_class}_{r.path}": bytes(r.content) for r in got} == GOOD and len(got) == len(GOOD)
    current = store.latest_generation(spark, f"{scratch}/out")
    expected = {k.split("/", 1)[1]: v for k, v in GOOD.items()}
    assert tree(f"{current}/displaced") == {"x/d/e": expected.pop("x/d/e")}
    assert tree(f"{current}/files") == expected
    aside = sorted((r.reason, r.doc_key, bytes(r.content)) for r in spark.read.parquet(f"{current}/quarantine").collect())
    assert aside == sorted([("bad_key", k, b"1") for k in BAD] + [("conflict", "x_file:/a/x/1", c) for c in (b"1", b"2")])


def test_failed_run_leaves_earlier_output(spark, scratch):
    write_records(spark, scratch, [("x_file:/a/x/1", b"old")])
    restoring.restore_packed_archive(spark, scratch, f"{scratch}/out")
    before = store.latest_generation(spark, f"{scratch}/out")
    write_records(spark, scratch, [("x_file:/a/x/" + "too-long" * 99, b"new"), ("x_file:/a/x/1", b"new")])
    with pytest.raises(Exception):
        restoring.restore_packed_archive(spark, scratch, f"{scratch}/out")
    assert store.latest_generation(spark, f"{scratch}/out") == before
    assert tree(f"{before}/files") == {"a/x/1": b"old"}
    write_records(spark, scratch, [])
    assert restoring.restore_packed_archive(spark, scratch, f"{scratch}/out").count() == 0
    assert store.latest_generation(spark, f"{scratch}/out") != before
