"""Path layout rules: root, class, rejection reason, on made-up paths."""

from __future__ import annotations

from corpuskit.functions.paths import BOTH_ROOTS
from corpuskit.sources.listing import with_layout
from helpers import TEST, TRAIN, classify_path

PATHS = [
    f"{TRAIN}/sci_med/1.txt",
    f"{TRAIN}/photo club/a b.txt",
    f"{TRAIN}/ästhetik/中文 %+=#.txt",
    f"{TRAIN}/loose.txt",
    f"{TRAIN}/.hidden",
    f"{TRAIN}/_x.crc",
    f"{TRAIN}/.git/config",
    f"{TRAIN}/_tmp/x.txt",
    f"{TRAIN}/sci_med/.x.swp",
    f"{TRAIN}/sci_med/_x.crc",
    f"{TRAIN}/sci_med/old/x.txt",
    f"{TRAIN}/sci_med/old/.x",
    f"{TRAIN}/sci_med/x.txt._COPYING_",
    f"{TRAIN}/x.txt._COPYING_",
    f"{TRAIN}/a//b.txt",
    f"{TRAIN}//b.txt",
    f"{TEST}/boats/1.txt",
    f"{TEST}/9.txt",
    "file:/data/corpus/trainer/x.txt",
    "file:/data/corpus/train",
    "hdfs:/data/corpus/train/sci_med/1.txt",
]


def test_layout_matches_the_rules(spark):
    rows = [(p, bytearray(b"x") if i % 3 else None) for i, p in enumerate(PATHS)]
    df = spark.createDataFrame(rows, "path string, content binary")
    got = {r.path: (r.split, r.doc_class, r.file_name, r.reason) for r in with_layout(df, BOTH_ROOTS).collect()}
    for p, content in rows:
        c = classify_path(p, BOTH_ROOTS)
        if c is None:
            assert p not in got
            continue
        reason = c[4] or (None if content is not None else "unreadable")
        assert got[p] == (c[1], c[2], c[3], reason), p
