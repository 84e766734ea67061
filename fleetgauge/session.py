"""SparkSession setup for the CLI. Library functions work with any caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy default, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Publishes each stream's input rate, latency and processing rate to Spark's metrics sinks.
    "spark.sql.streaming.metricsEnabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_s3_settings(endpoint: str) -> dict[str, str]:
    """Build the Spark settings for accessing ``s3a://`` paths through an endpoint.

    A plain HTTP endpoint is assumed to be an emulator, which needs path-style access. Credentials come from Hadoop's
    default provider chain (environment variables, instance roles), which keeps them out of the session config.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": str(
            endpoint.startswith("http://")
        ).lower(),
    }


def configure_s3_endpoint(spark: SparkSession, endpoint: str | None) -> None:
    """Apply ``build_s3_settings`` to a running session if ``endpoint`` is set. Call before accessing any bucket."""
    for key, value in build_s3_settings(endpoint).items() if endpoint else ():
        spark.sparkContext._jsc.hadoopConfiguration().set(
            key.removeprefix("spark.hadoop."), value
        )


def build_session(
    app_name: str = "fleetgauge", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session from ``DEFAULT_SPARK_CONF``, with ``settings`` as overrides.

    The master and resources come from ``spark-submit``.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("WARN")
    return spark
