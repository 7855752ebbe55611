"""Output generations: only committed ones count, the newest is current, and
an interrupted write leaves the previous output in force."""

from __future__ import annotations

import os

import pytest

from corpuskit.sinks import store


def test_uncommitted_generation_is_ignored(spark, scratch):
    loc = os.path.join(scratch, "out")
    with pytest.raises(FileNotFoundError):
        store.latest_generation(spark, loc)
    first = store.new_generation(spark, loc)
    spark.range(3).write.parquet(first)
    assert store.latest_generation(spark, loc) == first
    # A later run that died before committing: files but no _SUCCESS marker.
    broken = store.new_generation(spark, loc)
    os.makedirs(broken)
    with open(os.path.join(broken, "part-00000.parquet"), "wb") as f:
        f.write(b"half written")
    assert store.latest_generation(spark, loc) == first
    second = store.new_generation(spark, loc)
    spark.range(5).write.parquet(second)
    assert store.latest_generation(spark, loc) == second
    assert store.committed_generations(spark, loc) == [first, second]
    assert spark.read.parquet(store.latest_generation(spark, loc)).count() == 5
