"""Running totals over tables of any size, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one window partition should hold at most, and the fewest bits that cut a group.
ROWS_AT_ONCE, LEAST_BITS = 50_000, 10


def with_start(
    rows: DataFrame, group: str, key: str, size: str, across: bool = False, facts: DataFrame | None = None
) -> DataFrame:
    """``rows`` with a column start: the sum of ``size`` over the rows before it.

    Rows are ordered by ``key``, an evenly spread long, within their ``group``;
    neither may be null. With ``across`` the groups follow one another, else each
    starts at 0. The leading bits of the key cut every group into small runs; the
    runs are summed first, and only their totals are added up in order, so a group
    that holds most of the table is still spread over many tasks. The number of
    groups should be moderate. ``facts`` has further columns for every group; rows
    get them with their start, not by a join on the group alone.
    """
    bits = max(LEAST_BITS, (rows.count() // ROWS_AT_ONCE).bit_length())
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    summed = lambda column, w: F.coalesce(F.sum(column).over(before(w)), F.lit(0))
    cut = rows.withColumn("run", F.shiftright(key, 64 - bits))
    runs = cut.groupBy(group, "run").agg(F.sum(size).alias("total"))
    starts = runs.select(group, "run", summed("total", Window.partitionBy(group).orderBy("run")).alias("run_start"))
    if across:
        groups = runs.groupBy(group).agg(F.sum("total").alias("total"))
        offsets = groups.select(group, summed("total", Window.orderBy(group)).alias("offset"))
        starts = starts.join(offsets, group).select(group, "run", (F.col("run_start") + F.col("offset")).alias("run_start"))
    if facts is not None:
        starts = starts.join(facts, group)
    within = cut.withColumn("start", summed(size, Window.partitionBy(group, "run").orderBy(key, size)))
    return within.join(starts, [group, "run"]).withColumn("start", F.col("start") + F.col("run_start")).drop("run", "run_start")
