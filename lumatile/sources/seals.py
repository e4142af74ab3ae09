"""Verify the integrity of stored files with checksums, without decoding them."""

import hashlib
import posixpath

from pyarrow import fs
from pyspark.sql import DataFrame

from lumatile.operators.arrow import map_rows

CHECKSUM_SCHEMA = "file_path string, n_bytes bigint, modified bigint, digest string"
CHUNK_BYTES = 8 << 20


def compute_checksums(files: DataFrame, root: str) -> DataFrame:
    """Return the size, modification time and SHA-256 digest of each `file_path` under `root`."""

    def compute_checksum(file):
        filesystem, file_info = _stat_file(root, file.file_path)
        yield file.file_path, file_info.size, file_info.mtime_ns, _compute_digest(
            filesystem, file_info
        )

    return map_rows(
        _distribute_files(files.select("file_path")), compute_checksum, CHECKSUM_SCHEMA
    )


def find_damaged_files(
    checksums: DataFrame, root: str, full_check: bool = False
) -> DataFrame:
    """Return the `file_path` of each checksummed file that is missing or whose content changed.

    A file with unchanged size and modification time is only read if `full_check` is True.
    Storage errors fail the task instead of being reported as corruption.
    """

    def verify_checksum(expected):
        filesystem, file_info = _stat_file(root, expected.file_path)
        needs_digest = full_check or file_info.mtime_ns != expected.modified
        if file_info.size != expected.n_bytes or (
            needs_digest and _compute_digest(filesystem, file_info) != expected.digest
        ):
            yield (expected.file_path,)

    return map_rows(_distribute_files(checksums), verify_checksum, "file_path string")


def _distribute_files(files: DataFrame) -> DataFrame:
    """Deduplicate files and spread them across tasks.

    Rows are small but expensive to process, so an explicit partition count prevents coalescing.
    """
    n_partitions = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(n_partitions, "file_path").distinct()


def _stat_file(root: str, file_path: str) -> tuple[fs.FileSystem, fs.FileInfo]:
    filesystem, base_path = fs.FileSystem.from_uri(root)
    return filesystem, filesystem.get_file_info(posixpath.join(base_path, file_path))


def _compute_digest(filesystem: fs.FileSystem, file_info: fs.FileInfo) -> str:
    digest = hashlib.sha256()
    with filesystem.open_input_file(file_info.path) as stream:
        while chunk := stream.read(CHUNK_BYTES):
            digest.update(chunk)
    return digest.hexdigest()
