"""SparkSession defaults for these jobs. Every job also accepts a caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Expire cached file listings after a minute so tables pick up files landed by other applications.
    "spark.sql.metadataCacheTTLSeconds": "60",
    # Streaming state holds one row per provider, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Use JVM case mappings to avoid the slow load of ICU tables on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of each column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tiermap", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master and resource settings come from spark-submit or `overrides`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_in_one_task(*dfs: DataFrame) -> bool:
    """Check whether the combined estimated size of the DataFrames is below the AQE advisory partition size."""
    spark = dfs[0].sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    estimated_bytes = sum(
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        for df in dfs
    )
    return (
        estimated_bytes
        < spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            advisory_size
        )
    )
