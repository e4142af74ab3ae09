"""Distributed listing, reading and writing of files in shared storage.

A *file table* has the columns file_path (relative), n_bytes, file_bytes and root. Files loaded
from a table store their bytes inline. Files in a folder store only their `root` and are opened by
the task that decodes them, so they can exceed the 2 GB limit of a binary column.
"""

import io
import logging
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO

from pyarrow import dataset, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lumatile.operators.arrow import map_rows
from lumatile.operators.staging import checkpoint, stage

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = "file_path string, n_bytes bigint, retired boolean"
LISTING_SCHEMA = "file_path string, n_bytes bigint, is_file boolean"
BYTES_PER_TASK = 128 << 20
# Matches a path containing a NUL, or a segment that is empty, `.` or `..`.
UNSAFE_PATH_PATTERN = r"\x00|(\A|/)\.{0,2}(/|\z)"


class UnreadableFileError(ValueError):
    """A file's content is corrupt or missing. Storage errors instead fail the task and are retried."""


def load_file_table(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Build a file table from a (file_path, file_bytes) DataFrame or a folder's non-retired files."""
    if isinstance(source, DataFrame):
        return source.selectExpr(
            "file_path",
            "bigint(length(file_bytes)) AS n_bytes",
            "file_bytes",
            "string(NULL) AS root",
        )
    root = qualify_path(spark, source)
    parallelism = spark.sparkContext.defaultParallelism
    listing = _list_folder(spark, root)
    if exists(spark, _manifest_path(source)):
        retired = read_manifest(spark, source).where("retired")
        listing = listing.join(retired, "file_path", "left_anti")
    files = stage(listing, n_bytes=F.sum("n_bytes"))
    num_partitions = max(
        parallelism, min(files.rows, (files.metrics["n_bytes"] or 0) // BYTES_PER_TASK)
    )
    return _with_root_folder(files.table.repartition(num_partitions), root)


def _list_folder(spark: SparkSession, root: str) -> DataFrame:
    parallelism = spark.sparkContext.defaultParallelism
    # Avoid seeding with spark.range: its size estimate would make all downstream plans look tiny.
    entries = spark.createDataFrame([("", None, False)], LISTING_SCHEMA)
    # At depth two an archive has a folder per subject or visit, enough to parallelize the listing.
    for recursive in (False, False, True):
        entries = _expand_folders(entries.repartition(parallelism), root, recursive)
    return entries.where("is_file").drop("is_file")


def _expand_folders(entries: DataFrame, root: str, recursive: bool) -> DataFrame:
    def expand_entry(entry):
        if entry.is_file:
            return [entry]
        filesystem, base = fs.FileSystem.from_uri(root)
        selector = fs.FileSelector(
            posixpath.join(base, entry.file_path), recursive=recursive
        )
        children = filesystem.get_file_info(selector)
        return (
            (posixpath.relpath(child.path, base), child.size, child.is_file)
            for child in children
        )

    return map_rows(entries, expand_entry, LISTING_SCHEMA)


def _with_root_folder(files: DataFrame, root: str) -> DataFrame:
    return files.withColumns(
        {"file_bytes": lit(None).cast("binary"), "root": lit(root)}
    )


def read_text(files: DataFrame, keys: list[str]) -> DataFrame:
    """Read small text files into rows of `keys` and `body`, which is null if content is missing."""

    def read_body(file):
        try:
            with open_file(file) as stream:
                yield (stream.read().decode(errors="replace"),)
        except UnreadableFileError:
            yield (None,)

    return map_rows(files, read_body, "body string", keys)


def open_file(file: tuple) -> BinaryIO:
    """Open a file table row as a seekable stream. Safe to call on executors."""
    if file.file_bytes is not None:
        return io.BytesIO(file.file_bytes)
    if file.root is None:
        raise UnreadableFileError("the file has no content")
    filesystem, base = fs.FileSystem.from_uri(file.root)
    return filesystem.open_input_file(posixpath.join(base, file.file_path))


@contextmanager
def create_file(root: str, file_path: str) -> Iterator[BinaryIO]:
    """Write a file atomically by renaming a temporary file. Safe to call on executors.

    A lost executor leaves at most a hidden temporary file, and a retried or speculative task
    overwrites the target with identical content.
    """
    filesystem, base = fs.FileSystem.from_uri(root)
    target_path = posixpath.join(base, file_path)
    folder, name = posixpath.split(target_path)
    temp_path = posixpath.join(folder, f".{name}.{uuid.uuid4().hex}.draft")
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, target_path)


def write_files(
    spark: SparkSession,
    folder: str,
    write_fn: Callable[[str], DataFrame],
    append: bool = False,
) -> DataFrame:
    """Claim a folder, run `write_fn` once against its root, and return the written files.

    Unless `append` is set, the new files replace the folder's contents. Existing files with the same
    name are overwritten. The rest are marked *retired* in the `<folder>.manifest` table, which
    excludes them from `load_file_table`. Deleting them is left to the folder's owner.
    """
    folder_existed = exists(spark, folder)
    root = qualify_path(spark, claim_output_folder(spark, folder))
    written_files = checkpoint(write_fn(root))
    if not append:
        manifest = written_files.selectExpr("file_path", "n_bytes", "false AS retired")
        if folder_existed:
            stale_files = stage(
                _list_folder(spark, root).join(written_files, "file_path", "left_anti")
            )
            manifest = manifest.unionByName(
                stale_files.table.selectExpr("*", "true AS retired")
            )
            if stale_files.rows:
                log.warning(
                    "%s has %d retired files; see its manifest",
                    folder,
                    stale_files.rows,
                )
        manifest.write.parquet(
            claim_output_folder(spark, _manifest_path(folder)), "overwrite"
        )
    return _with_root_folder(written_files, root)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read an output folder's manifest: each file and whether the last run `retired` it."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(_manifest_path(folder))


def find_retired_files(root: str, file_paths: list[str]) -> set[str]:
    """Return the given paths that the manifest marks as retired. Does not need a SparkSession."""
    filesystem, base = fs.FileSystem.from_uri(root)
    manifest_info = filesystem.get_file_info(_manifest_path(base))
    if not file_paths or manifest_info.type != fs.FileType.Directory:
        return set()
    manifest = dataset.dataset(manifest_info.path, filesystem=filesystem)
    if not manifest.files:
        return set()
    retired_filter = dataset.field("retired") & dataset.field("file_path").isin(
        file_paths
    )
    return set(
        manifest.to_table(["file_path"], retired_filter)["file_path"].to_pylist()
    )


def unpack_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each (file_path, file_bytes) row as a file in `folder`, and return the written files.

    Null bytes produce an empty file. Paths that are not normalized and relative are skipped to
    prevent path traversal outside the folder.
    """

    def write_file(root, file):
        with create_file(root, file.file_path) as stream:
            size = stream.write(file.file_bytes or b"")
        yield (size,)

    def write_all(root: str) -> DataFrame:
        filesystem, base = fs.FileSystem.from_uri(root)
        filesystem.create_dir(base)
        return map_rows(
            safe_files, partial(write_file, root), "n_bytes bigint", ["file_path"]
        )

    safe_files = files.select("file_path", "file_bytes").where(
        ~col("file_path").rlike(UNSAFE_PATH_PATTERN)
    )
    return write_files(files.sparkSession, folder, write_all)


def _manifest_path(folder: str) -> str:
    return f"{str(folder).rstrip('/')}.manifest"


def qualify_path(spark: SparkSession, path: str, for_spark: bool = False) -> str:
    """Resolve a path to a fully qualified URI as Spark does, formatted for PyArrow by default."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    qualified_path = filesystem.makeQualified(hadoop_path)
    if for_spark:
        return qualified_path.toString()
    return qualified_path.toUri().toASCIIString().replace("s3a://", "s3://", 1)


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def claim_output_folder(spark: SparkSession, path: str) -> str:
    """Ensure that this library owns an output folder before it is written or replaced.

    A new or empty folder is claimed with a hidden sibling marker file. A non-empty folder without
    a marker is rejected, so a mistyped path cannot make Spark overwrite unrelated data.
    """
    filesystem, folder = _resolve_hadoop_path(spark, path)
    _, marker = _resolve_hadoop_path(spark, f"{path}/../.{folder.getName()}.lumatile")
    if not filesystem.exists(marker):
        if (
            filesystem.exists(folder)
            and filesystem.listStatusIterator(folder).hasNext()
        ):
            raise FileExistsError(f"{path} holds data that lumatile did not write")
        filesystem.createNewFile(marker)
    return path


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
