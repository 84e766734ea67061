"""Persist intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Once a result is on shared storage, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only a local session falls back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="fleetgauge-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but write compressed Parquet so large results support column pruning and cheap counts."""
    spark = df.sparkSession
    staging_path = new_scratch_path(spark, "staged")
    with settings_applied(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.option("compression", "zstd").parquet(staging_path)
    return spark.read.schema(df.schema).parquet(staging_path)


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, skipping keys that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
