"""Whole texts as bytes, shared by the document operators.

Inside a Python worker a text is handled as its UTF-8 bytes: splitting,
lower-casing and cleaning are then single passes in C, and bytes from 0x80 up
(every non-ASCII character) pass through untouched. A null text is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = bytes(range(ord("A"), ord("Z") + 1))
#: A-Z to a-z, everything else unchanged.
LOWER = bytes.maketrans(UPPER, UPPER.lower())


def lower_words_table() -> bytes:
    """Translation that lower-cases A-Z and turns every ASCII byte that is
    neither a letter nor a digit into a space."""
    keep = set(b"0123456789") | set(UPPER) | set(UPPER.lower()) | set(range(128, 256))
    return bytes(LOWER[b] if b in keep else 0x20 for b in range(256))


LOWER_WORDS = lower_words_table()


def each_text(texts: pa.Array) -> Iterator[bytes]:
    """The texts one at a time, so a batch of long ones is never copied whole."""
    for value in texts.cast(pa.binary() if texts.type == pa.string() else pa.large_binary()):
        yield value.as_py() or b""


def per_text(fn: Callable[[Iterator[bytes]], pa.Array], returns: str) -> Callable[[Column], Column]:
    """A column function that applies ``fn`` to the texts of each Arrow batch.

    It is marked non-deterministic so that the optimizer never evaluates it
    twice when a filter follows.
    """

    def run(texts: pa.Array) -> pa.Array:
        return fn(each_text(texts))

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, returns).asNondeterministic()


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` doesn't have."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
