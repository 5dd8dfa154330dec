"""Spark session configuration tuned for these jobs. These settings never affect results."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

PREFERRED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let AQE use a shuffled hash join, skipping the sort, when every build-side partition is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A load generates several hundred classes. The default cache size of 100 forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation dominates the time it takes to
    # build a plan with a hundred or so rules.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

V1_SOURCES_SETTING = "spark.sql.sources.useV1SourceList"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the preferred settings, overridden by `settings`.

    If `master` is omitted, the one passed to `spark-submit` is used.
    """
    conf = SparkConf().setAll(list({**PREFERRED_SETTINGS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.appName("cleanmart").config(conf=conf).getOrCreate()


def counting_session(spark: SparkSession) -> SparkSession:
    """Clone the session with aggregate pushdown enabled, so `count(*)` reads Parquet footers.

    This requires the DataSource V2 Parquet reader. The caller's session is unchanged.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    v1_sources = spark.conf.get(V1_SOURCES_SETTING).split(",")
    session.conf.set(
        V1_SOURCES_SETTING, ",".join(name for name in v1_sources if name != "parquet")
    )
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return session


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism
