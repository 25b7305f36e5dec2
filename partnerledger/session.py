"""Spark session setup for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Adaptive query execution handles skewed join keys. The larger codegen cache avoids recompiling the same code
# for every micro-batch, and the higher discovery threshold lets partitions be listed without a Spark job.
# None of these settings affect results.
SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("partnerledger").config(
        map={**SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
