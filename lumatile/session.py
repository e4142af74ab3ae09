"""Session settings and the shared folder that holds checkpoints and scratch tables."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def get_session(app_name: str = "lumatile") -> SparkSession:
    """Return the active session, or create one configured by spark-submit."""
    return tune_session(SparkSession.builder.appName(app_name).getOrCreate())


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply runtime tuning defaults without overriding user settings."""
    defaults = {
        # Compressed image data costs far more to process per byte than typical tabular data, so
        # small inputs and shuffles are worth spreading over all cores. Large ones are unaffected.
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        # Without this limit, partition discovery launches one task per folder.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * spark.sparkContext.defaultParallelism
        ),
    }
    return set_defaults(spark, defaults)


def set_defaults(spark: SparkSession, defaults: dict[str, str]) -> SparkSession:
    """Apply each default whose config key is not already set."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under spark.checkpoint.dir, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="lumatile-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for a job with no explicit output location."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
