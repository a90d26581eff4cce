"""Build a SparkSession tuned for the holdshelf jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings affect performance only, not results.
TUNING_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # ID columns compress so well that file sizes underestimate their in-memory size. Broadcast
    # only tiny tables up front, and let AQE decide on the rest from runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "2m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    # Streaming state grows with the library catalog, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Reports share most of their stages, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("holdshelf").config(
        "spark.ui.enabled", "false"
    )
    if master:
        builder = builder.master(master)
    return builder.config(map={**TUNING_CONF, **(extra_conf or {})}).getOrCreate()
