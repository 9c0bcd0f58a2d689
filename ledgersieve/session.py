"""SparkSession setup with the recommended configuration for these jobs."""

from threading import Thread

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams never drop late rows, so their state is unbounded and should be kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Reduce per-batch overhead: cache more generated code, look it up faster, and record less debug
    # information for each expression and plan update.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, config_overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("ledgersieve").config(
        map=RECOMMENDED_SETTINGS | (config_overrides or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.sparkContext.master.startswith("local"):
        # The JVM takes seconds to build its Unicode case tables on first use, which blocks all its tasks.
        # Warm them up in the background on a core that is idle during startup.
        Thread(target=lambda: spark.sql("VALUES (upper('a'))").collect()).start()
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or a default based on the available cores."""
    if configured := spark.conf.get("spark.sql.shuffle.partitions", None):
        return int(configured)
    sc = spark.sparkContext
    # A cluster may still be scaling up, so use at least Spark's default of 200.
    return max(sc.defaultParallelism, 1 if sc.master.startswith("local") else 200)
