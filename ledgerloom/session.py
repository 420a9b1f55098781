"""Build and configure Spark sessions with the settings the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

# Settings the jobs need to run reliably at scale, including on caller-provided sessions.
SCALE_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with the input, so keep it on disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Additional settings for the ledger tables, whose rows are wide but take only about 20 bytes each on disk.
LEDGER_SETTINGS = {
    # The JVM does not JIT-compile larger methods, and interpreting them is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Avoid rendering the full query plan in detail for each of a posting run's many stages.
    "spark.sql.ui.explainMode": "simple",
    # Scans receive explicit file and folder paths, so file listing would otherwise launch one task per path.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}
# If every partition on one side of a join fits within this size, a shuffled hash join avoids sorting the wide rows.
_LEDGER_PARTITION_SIZE = "32m"
# Interface lines are clustered in a small part of their table, so one task per core would leave most cores idle.
_TASKS_PER_CORE, _LEAST_TASKS = 4, 32

RECOMMENDED_SETTINGS = {
    **SCALE_SETTINGS,
    **LEDGER_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming jobs checkpoint on every trigger; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Posting is CPU-intensive per line, so even small runs benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # One posting run compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is taken from the Spark configuration."""
    builder = SparkSession.builder.appName("ledgerloom").config(
        map={**RECOMMENDED_SETTINGS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def prepare(
    spark: SparkSession, settings: Mapping[str, str] = SCALE_SETTINGS
) -> SparkSession:
    """Apply ``settings`` to the session without overriding values that are already set."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def prepare_for_ledger(spark: SparkSession) -> SparkSession:
    """Like :func:`prepare`, with additional settings for reading the ledger tables."""
    min_partitions = str(
        max(_TASKS_PER_CORE * spark.sparkContext.defaultParallelism, _LEAST_TASKS)
    )
    partition_settings = {
        "spark.sql.files.minPartitionNum": min_partitions,
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": min_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _LEDGER_PARTITION_SIZE,
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": _LEDGER_PARTITION_SIZE,
    }
    return prepare(spark, SCALE_SETTINGS | LEDGER_SETTINGS | partition_settings)
