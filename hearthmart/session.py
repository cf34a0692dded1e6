"""SparkSession builder and default configuration for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

HUGE_METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen above this size.
    HUGE_METHOD_LIMIT_SETTING: "8000",
    # Capturing the Python call site of every expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state grows with the number of orders, so store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("hearthmart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def compilable_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit codegen method size for wide tables, unless a limit is already set."""
    if spark.conf.get(HUGE_METHOD_LIMIT_SETTING, None) is not None:
        yield
        return
    spark.conf.set(
        HUGE_METHOD_LIMIT_SETTING, DEFAULT_SETTINGS[HUGE_METHOD_LIMIT_SETTING]
    )
    try:
        yield
    finally:
        spark.conf.unset(HUGE_METHOD_LIMIT_SETTING)
