"""Streaming sources for landing folders and stored tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, regexp_replace
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from lumatile.session import tune_session
from lumatile.sources.files import qualify_path, find_retired_files
from lumatile.sources.store import WRITE_OPTIONS

# By default, a file source ignores files more than a week older than the newest it has seen.
MAX_FILE_AGE = "36500d"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_table_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream rows from Parquet files as they land in a folder."""
    return _create_stream_reader(spark, schema, files_per_batch).parquet(str(folder))


def read_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream files that land anywhere under a folder, as file_path (relative) and file_bytes.

    Files must be moved into place atomically. Spark does not report empty files. Files marked as
    retired in the folder's manifest at the time their batch is read are skipped.
    """
    root = qualify_path(spark, folder)

    def is_active(file_paths: pa.Array) -> pa.Array:
        retired = find_retired_files(root, paths := file_paths.to_pylist())
        return pa.array([path not in retired for path in paths], pa.bool_())

    files = (
        _create_stream_reader(spark, BINARY_FILE_SCHEMA, files_per_batch)
        .format("binaryFile")
        .load(str(folder))
    )
    root_depth = len(urlsplit(root).path.strip("/").split("/"))
    root_pattern = rf"\A[^:]+:(?://[^/]*)?(?:/[^/]+){{{root_depth}}}/"
    relative_files = files.select(
        regexp_replace("path", root_pattern, "").alias("file_path"),
        col("content").alias("file_bytes"),
    )
    return relative_files.where(arrow_udf(is_active, "boolean")("file_path"))


def replay_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    scratch_dir: str,
    n_batches: int = 3,
) -> DataFrame:
    """Replay a stored table as a stream of about `n_batches` micro-batches, to backfill a new job.

    A table with enough files is streamed in place. Otherwise it is first copied to the new folder
    `scratch_dir`, in files small enough that each batch has the same parallelism as the table.
    """
    reader = tune_session(spark).read.schema(schema)
    df = reader.parquet(path)
    if len(df.inputFiles()) < n_batches:
        n_files = n_batches * max(df.rdd.getNumPartitions(), 1)
        rows_per_file = max(ceil(df.count() / n_files), 1)
        df.write.options(maxRecordsPerFile=rows_per_file, **WRITE_OPTIONS).parquet(
            scratch_dir
        )
        path = scratch_dir
        df = reader.parquet(scratch_dir)
    return read_table_stream(
        spark, path, schema, ceil(len(df.inputFiles()) / n_batches)
    )


@contextmanager
def small_state(spark: SparkSession) -> Iterator[None]:
    """Configure streams started in this context for id-only state: on disk, in few partitions.

    Ids are never evicted, so they are stored in RocksDB rather than on the heap. A stream's shuffle
    partition count is fixed at its first start, and every batch writes a file per partition. A count
    tuned for pixel data is far too high for ids, so it is capped at one partition per core.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    overrides = {
        "spark.sql.shuffle.partitions": min(
            shuffle_partitions, spark.sparkContext.defaultParallelism
        ),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE_PROVIDER,
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Run a streaming job in micro-batches until all available data has been processed."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _create_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int
) -> DataStreamReader:
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=MAX_FILE_AGE,
        recursiveFileLookup=True,
    )
