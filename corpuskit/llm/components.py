"""Connected components of a link table, as repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuskit.llm.storage import saved


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node, as (node, root).

    ``links`` has two columns, node and link, with link < node; a node that is
    the smallest of its component gets no row. In each round a node keeps only
    its smallest link, its other links are tied to that one instead, and links to
    a node that has a smaller link itself move on to it. The rounds end when no
    link moved. Every round is written out, so a lost executor repeats one round
    at most.
    """
    links = saved(links.distinct().withColumn("moved", F.lit(True)), "links")
    while links.agg(F.max("moved")).first()[0]:
        lowest = saved(links.groupBy("node").agg(F.min("link").alias("low")), "lowest")
        tied = (
            links.join(lowest, "node")
            .where(F.col("link") != F.col("low"))
            .select(F.col("link").alias("node"), F.col("low").alias("link"), F.lit(True).alias("moved"))
        )
        further = lowest.select(F.col("node").alias("low"), F.col("low").alias("lower"))
        jumped = lowest.join(further, "low", "left").select(
            "node", F.coalesce("lower", "low").alias("link"), F.col("lower").isNotNull().alias("moved")
        )
        links = saved(jumped.unionByName(tied).groupBy("node", "link").agg(F.max("moved").alias("moved")), "links")
    return links.select("node", F.col("link").alias("root"))
