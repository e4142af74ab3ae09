"""Common code for data sources that read a folder of image files in place.

Pushed-down comparisons, `IN` lists and null checks determine which files are opened and which parts
are decoded. Spark does not push down `OR`, so use `IN` instead. Planning does not open any images:
uncompressed files are split into byte ranges by size, and each split reads the parts that start in
its range. Gzipped files are not splittable.
"""

import operator
import pickle
import posixpath
from abc import abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from math import inf, isnan
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as source

from lumatile.operators.arrow import write_batches
from lumatile.session import new_work_folder
from lumatile.sources.files import (
    BYTES_PER_TASK,
    UnreadableFileError,
    create_file,
    qualify_path,
    find_retired_files,
)

# Estimated cost of opening a file, expressed as an equivalent number of bytes read.
FILE_OPEN_COST_BYTES = 128 << 10

FILTER_OPERATORS = {
    source.EqualTo: operator.eq,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.In: lambda value, allowed_values: value in allowed_values,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}

# The filters of one scan, combined with AND.
ScanFilters = Sequence[source.Filter]


def open_source(
    spark: SparkSession,
    source_cls: type[source.DataSource],
    folder: str,
    always_true_filter: str,
    **options: int,
) -> DataFrame:
    """Load a folder through a data source. `always_true_filter` is a comparison all rows satisfy."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(source_cls)
    reader = spark.read.format(source_cls.name()).options(
        **options,
        min_tasks=spark.sparkContext.defaultParallelism,
        requests=qualify_path(
            spark, new_work_folder(spark, f"{source_cls.name()}-requests")
        ),
    )
    # This filter ensures that even full scans are registered via pushFilters; see PendingScans.
    return reader.load(qualify_path(spark, folder)).where(always_true_filter)


class FileSplit(NamedTuple):
    """A file table row with a byte range. The split covers the parts that start in that range."""

    file_path: str
    n_bytes: int
    root: str
    starts: range
    file_bytes: None = None


class PendingScans:
    """Tracks the scans of a loaded table that have been planned but have not started.

    Spark keeps only the most recently planned reader for a loaded Python source and reuses it for
    the table's other scans. A self-join would lose the rows that match only its first side's
    filters. Each reader therefore serves all pending scans, and Spark reapplies each scan's filters.
    Scans are planned in separate processes, so the list is persisted to a file in the shared folder.
    """

    FILE = "pending"

    def __init__(self, root: str | None):
        self._root = root

    def add(self, filters: ScanFilters) -> list[ScanFilters]:
        pending = [*self._read(), filters]
        self._write(pending)
        return pending

    def clear(self) -> None:
        self._write([])

    def _read(self) -> list[ScanFilters]:
        if self._root is None:
            return []
        filesystem, base = fs.FileSystem.from_uri(self._root)
        if not filesystem.get_file_info(
            path := posixpath.join(base, self.FILE)
        ).is_file:
            return []
        with filesystem.open_input_file(path) as stream:
            return pickle.loads(stream.read())

    def _write(self, pending: list[ScanFilters]) -> None:
        if self._root is not None:
            with create_file(self._root, self.FILE) as stream:
                stream.write(pickle.dumps(pending))


class ArchiveReader(source.DataSourceReader):
    """Base reader for an archive partitioned by `KEY`, with one `FOLDER` per key value."""

    KEY: str
    FOLDER: str

    def __init__(self, options: dict, schema: pa.Schema):
        self._root, self._schema = options["path"], schema
        self._split_bytes = int(options.get("split_bytes", BYTES_PER_TASK))
        self._min_tasks = int(options.get("min_tasks", 1))
        self._pending = PendingScans(options.get("requests"))
        self._requests: list[ScanFilters] = [[]]

    @abstractmethod
    def keys_of(self, path: str) -> dict | None:
        """Parse the key columns from a file path, or return None if the file is not in the table."""

    @abstractmethod
    def decode(self, split: FileSplit, path_keys: dict) -> Iterator[dict]:
        """Yield the remaining columns of a split's rows. Rows that fail `may_match` can be skipped."""

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        self._requests = self._pending.add(filters)
        return filters

    def partitions(self) -> list[source.InputPartition]:
        """Plan similarly sized partitions, splitting large uncompressed files and packing small ones."""
        sizes = self._wanted_files()
        avg_task_bytes = -(
            -sum(size + FILE_OPEN_COST_BYTES for size in sizes.values())
            // self._min_tasks
        )
        target_bytes = min(self._split_bytes, max(avg_task_bytes, FILE_OPEN_COST_BYTES))
        tasks, remaining_bytes = [[]], target_bytes
        for path, size in sorted(sizes.items()):
            all_offsets = range(1 << 62)
            split_offsets = (
                [0] if path.endswith(".gz") else range(0, size, target_bytes)
            )
            for start in split_offsets:
                if remaining_bytes <= 0:
                    tasks.append([])
                    remaining_bytes = target_bytes
                is_last = start == split_offsets[-1]
                byte_range = all_offsets[
                    start : None if is_last else start + target_bytes
                ]
                tasks[-1].append(FileSplit(path, size, self._root, byte_range))
                remaining_bytes -= FILE_OPEN_COST_BYTES + (
                    size - start if is_last else target_bytes
                )
        return [source.InputPartition(task) for task in enumerate(tasks)]

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        partition_index, splits = partition.value
        if partition_index == 0:
            self._pending.clear()
        return write_batches(
            (row for split in splits for row in self._rows(split)), self._schema
        )

    def _rows(self, split: FileSplit) -> Iterator[tuple]:
        path_keys = self.keys_of(split.file_path)
        try:
            for decoded in self.decode(split, path_keys):
                row = path_keys | decoded
                yield tuple(row[name] for name in self._schema.names)
        except UnreadableFileError:
            return

    def _wanted_files(self) -> dict[str, int]:
        """Return matching files and their sizes, pruning folders if every scan specifies its keys."""
        filesystem, base = fs.FileSystem.from_uri(self._root)
        keys_per_scan = [
            _extract_key_values(filters, self.KEY) for filters in self._requests
        ]
        if None in keys_per_scan:
            selectors = [fs.FileSelector(base, recursive=True)]
        else:
            folders = (
                posixpath.join(base, self.FOLDER.format(key))
                for key in set().union(*keys_per_scan)
            )
            selectors = [
                fs.FileSelector(folder, allow_not_found=True) for folder in folders
            ]
        file_infos = (
            file
            for selector in selectors
            for file in filesystem.get_file_info(selector)
        )
        sizes = {
            path: file.size
            for file in file_infos
            if file.is_file
            and (path_keys := self.keys_of(path := posixpath.relpath(file.path, base)))
            and self.may_match(path_keys)
        }
        retired = find_retired_files(self._root, list(sizes))
        return {path: size for path, size in sizes.items() if path not in retired}

    def may_match(self, partial_row: dict) -> bool:
        """Return whether a row with these column values could satisfy any scan's filters."""
        return any(
            all(
                _evaluate_filter(predicate, partial_row[name])
                for predicate in filters
                if (name := _get_filter_column(predicate)) in partial_row
            )
            for filters in self._requests
        )


def _get_filter_column(predicate: source.Filter) -> str:
    return (
        _get_filter_column(predicate.child)
        if isinstance(predicate, source.Not)
        else ".".join(predicate.attribute)
    )


def _evaluate_filter(predicate: source.Filter, value) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where a comparison with null returns None."""
    match predicate:
        case source.Not():
            return (
                None
                if (child_result := _evaluate_filter(predicate.child, value)) is None
                else not child_result
            )
        case source.IsNull() | source.IsNotNull():
            return (value is None) == isinstance(predicate, source.IsNull)
        case source.EqualNullSafe():
            return value == predicate.value
    # In Spark SQL, NaN is greater than any number.
    operand = (
        inf
        if isinstance(predicate.value, float) and isnan(predicate.value)
        else predicate.value
    )
    return None if value is None else FILTER_OPERATORS[type(predicate)](value, operand)


def _extract_key_values(filters: ScanFilters, key: str) -> set[int] | None:
    for predicate in filters:
        if _get_filter_column(predicate) == key and isinstance(
            predicate, source.EqualTo | source.In
        ):
            return set(
                predicate.value
                if isinstance(predicate, source.In)
                else [predicate.value]
            ) - {None}
    return None
