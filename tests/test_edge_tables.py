"""Every query with reference SQL, on tiny tables built here with the odd
rows the shipped tables may lack. All contents are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpuskit.plans import listing

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
TR = "file:/data/corpus/train"
TE = "file:/data/corpus/test"

FILES = [
    (f"{TR}/sci_med/1.txt", T0, b"dose dose\n"),
    (f"{TR}/sci_med/1.txt", T0, b"dose dose\n"),  # listed twice
    (f"{TR}/sci_space/2.txt", T0, b"  orbit \"x\" \t"),
    (f"{TR}/photo club/3 a%+=#.txt", T0, b"\xef\xbb\xbfcam\xffera \xed\xa0\x80"),
    (f"{TR}/loose.txt", T0, b""),
    (f"{TR}/.git/config", T0, b"hidden dir"),
    (f"{TR}/_tmp/x.txt", T0, b"hidden dir"),
    (f"{TR}/sci_med/.swap", T0, None),  # hidden before unreadable
    (f"{TR}/sci_med/old/deep.txt", T0, None),  # nested before unreadable
    (f"{TR}/sci_med/4.txt._COPYING_", T0, b"part"),
    (f"{TR}/sci_med/5.txt", T0, None),
    (f"{TR}/retro_games/6.txt", T0, b" \x0b\x0c\r\n"),
    (f"{TR}/a//7.txt", T0, b"double slash"),
    (f"{TR}/sci_med/8.txt", T0, b"dup content"),
    (f"{TE}/sci_med/8.txt", T0, b"dup content"),
    (f"{TE}/ästhetik/9.txt", T0, b"sch\xc3\xb6n sch\xc3\xb6n ab\xc2\x85"),
    (f"{TE}/new class/10.txt", T0, b"dose"),
]

PACKED = [
    ("a_b", b"x"), ("a_b", b"x"), ("a_c", b"1"), ("a_c", b"2"), ("nosep", b"y y"),
    ("_lead", b""), ("", b"z"), ("_", b"\xff"), ("sci_med_file:/a/sci_med/1.txt", b"dose"),
]

CHANGES = [
    (1, f"{TR}/sci_med/1.txt", "put", T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=1, seconds=5), b"new text"),
    (2, f"{TR}/sci_med/1.txt", "delete", T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=1, seconds=6), None),
    (3, f"{TR}/sci_space/2.txt", "put", T0 - dt.timedelta(days=1), T0 + dt.timedelta(hours=2), b"stale"),
    (4, f"{TR}/pets/new.txt", "put", T0 + dt.timedelta(hours=3), T0 + dt.timedelta(days=2), b"late put"),
    (4, f"{TR}/pets/new.txt", "put", T0 + dt.timedelta(hours=3), T0 + dt.timedelta(days=2), b"late put"),
    (5, f"{TR}/gone/never.txt", "delete", T0 + dt.timedelta(hours=4), T0 + dt.timedelta(hours=4), None),
    (6, f"{TR}/retro_games/6.txt", "put", T0 + dt.timedelta(hours=5), T0 + dt.timedelta(hours=7, minutes=59), b"retro"),
]

CLASSES = [("sci_med", "sci", 1, False), ("sci_space", "sci", 2, False), ("astro", "astro", 3, True)]


def write_tables(folder: str) -> str:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.table({
        "path": [f[0] for f in FILES],
        "modified": pa.array([f[1] for f in FILES], pa.timestamp("us", tz="UTC")),
        "length": pa.array([len(f[2]) if f[2] is not None else 7 for f in FILES], pa.int64()),
        "content": pa.array([f[2] for f in FILES], pa.binary()),
    }), f"{folder}/corpus_files.parquet")
    pq.write_table(pa.table({
        "doc_key": [k for k, _ in PACKED], "content": pa.array([c for _, c in PACKED], pa.binary()),
    }), f"{folder}/packed_records.parquet")
    pq.write_table(pa.table({
        "change_id": pa.array([c[0] for c in CHANGES], pa.int64()),
        "path": [c[1] for c in CHANGES],
        "change": [c[2] for c in CHANGES],
        "changed_at": pa.array([c[3] for c in CHANGES], pa.timestamp("us", tz="UTC")),
        "received_at": pa.array([c[4] for c in CHANGES], pa.timestamp("us", tz="UTC")),
        "content": pa.array([c[5] for c in CHANGES], pa.binary()),
    }), f"{folder}/file_changes.parquet")
    pq.write_table(pa.table({
        "class_dir": [c[0] for c in CLASSES], "top_group": [c[1] for c in CLASSES],
        "label_id": pa.array([c[2] for c in CLASSES], pa.int32()), "retired": [c[3] for c in CLASSES],
        "created": pa.array([T0] * len(CLASSES), pa.timestamp("us", tz="UTC")),
        "description": [None] * len(CLASSES),
    }), f"{folder}/class_dirs.parquet")
    return folder


@pytest.fixture(scope="module")
def edge_dir(tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("edge")))


def test_manifest_refuses_paths_outside_the_roots(spark, tmp_path):
    folder = write_tables(str(tmp_path / "outside"))
    rows = pq.read_table(f"{folder}/corpus_files.parquet").to_pylist()
    rows.append({"path": "file:/data/corpus/trainer/x.txt", "modified": T0, "length": 1, "content": b"x"})
    pq.write_table(pa.Table.from_pylist(rows, schema=pq.read_schema(f"{folder}/corpus_files.parquet")),
                   f"{folder}/corpus_files.parquet")
    with pytest.raises(ValueError):
        listing.corpus_manifest(spark, folder)
