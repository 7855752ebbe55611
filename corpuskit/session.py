"""A SparkSession configured for the corpus jobs.

On a cluster the session usually comes from ``spark-submit``; this helper is
for local runs and tests. Settings that matter at any scale:

* adaptive execution on, with partition coalescing and skew-join splitting,
  so shuffle sizes follow the data rather than a fixed partition count;
* UTC session time zone (timestamps in the tables are UTC);
* Arrow for any pandas conversion.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "corpuskit", **conf: str) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
