"""Test helpers: brute-force versions of the corpus rules in plain Python,
row normalisation and multiset comparison."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter

import pyarrow.parquet as pq

TRAIN = "file:/data/corpus/train"
TEST = "file:/data/corpus/test"
_WS = re.compile(r"[ \t\n\x0b\x0c\r]+")


def java_split(text: str | None) -> list[str]:
    """``String.split("\\\\s+")``: trailing empty tokens dropped, a leading one kept."""
    if text is None:
        return []
    if text == "":
        return [""]
    parts = _WS.split(text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def decode(content: bytes) -> str:
    return content.decode("utf-8", errors="replace")


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def classify_path(path: str, roots=(TRAIN,), allow_loose=True):
    """(root, split, doc_class, file_name, reason) or None when under no root."""
    for root in roots:
        if path.startswith(root + "/"):
            segs = path[len(root) + 1:].split("/")
            split = root.rsplit("/", 1)[-1]
            name = segs[-1]
            d = segs[0] if len(segs) == 2 else None
            if len(segs) > 2 or (len(segs) == 1 and not allow_loose):
                reason = "nested"
            elif name.startswith((".", "_")) or (d is not None and d.startswith((".", "_"))):
                reason = "hidden"
            elif name.endswith("._COPYING_"):
                reason = "partial"
            else:
                reason = None
            return root, split, d if d is not None else split, name, reason
    return None


def accepted(rows, roots=(TRAIN,), allow_loose=True) -> dict[str, dict]:
    """Accepted files by path (first copy of repeated entries)."""
    out = {}
    for r in rows:
        c = classify_path(r["path"], roots, allow_loose)
        if c is None or c[4] is not None or r["content"] is None:
            continue
        if r["path"] not in out:
            out[r["path"]] = {**r, "split": c[1], "doc_class": c[2], "file_name": c[3]}
    return out


def class_word_counts(docs) -> Counter:
    cw = Counter()
    for d in docs:
        for w in java_split(decode(d["content"])):
            cw[(d["doc_class"], w)] += 1
    return cw


def key_class(doc_key: str) -> str:
    return doc_key.split("_", 1)[0]


def norm(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df, cols=None) -> Counter:
    cols = cols or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def assert_same(got: Counter, expected: Counter, label: str = ""):
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{label}: {sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )


def close(a: float, b: float, rel: float = 1e-9) -> bool:
    return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
