"""SparkSession setup for the CLI. The jobs themselves can run in any session."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Reduce the overhead of rebuilding the same query plans in every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}


def create_spark_session(
    app_name: str = "clickloom", *, hive: bool = False
) -> SparkSession:
    """Create a session with the recommended settings. spark-submit settings take precedence."""
    # The spark-submit settings are only available once the JVM gateway is initialized.
    SparkContext._ensure_initialized()
    submit_conf = SparkConf()
    builder = SparkSession.builder.appName(app_name)
    for key, value in RECOMMENDED_SETTINGS.items():
        if not submit_conf.contains(key):
            builder = builder.config(key, value)
    return (builder.enableHiveSupport() if hive else builder).getOrCreate()
