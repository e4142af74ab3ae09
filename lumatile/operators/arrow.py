"""Run NumPy kernels on Spark DataFrames through Arrow.

A kernel reads named tuples and yields plain tuples. Values are converted as follows:

* numeric arrays become flat, read-only NumPy views of the Arrow batch, and tile geometry
  columns become tuples;
* a missing float is null in Spark and NaN in NumPy, in both directions;
* a null element of an integer array, which can only be a mask plane, is read as NO_DATA.

Input and output are both streamed in batches of bounded size, so a task's memory usage does not
depend on the number of rows in a partition or group.
"""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import redirect_stdout
from functools import cache
from io import StringIO
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lumatile.model import NO_DATA
from lumatile.operators.staging import checkpoint
from lumatile.session import overridden, set_defaults

GEOMETRY_COLUMNS = ["extent", "origin", "shape"]
# Kept small: a Python worker holds several copies of a batch, and a task has one worker per kernel.
BATCH_BYTES = 2 << 20
ROW_OVERHEAD_BYTES = 1 << 10
# Narrow numeric rows total about BATCH_BYTES at this row count, so no byte limit is needed.
ARROW_BATCH_LIMITS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": str(1 << 16),
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap input Arrow batches at the kernel output batch size, unless the user has set a limit."""
    set_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def map_rows(
    df: DataFrame, kernel: Callable, returns: str, passthrough: Sequence[str] = ()
) -> DataFrame:
    """Call `kernel(row)` for every row and prepend the `passthrough` columns to each result."""
    passthrough_indices = [df.columns.index(name) for name in passthrough]

    def process_partition(rows):
        for row in rows:
            passthrough_values = [row[i] for i in passthrough_indices]
            for result in kernel(row):
                yield (*passthrough_values, *result)

    return map_partitions(
        df, process_partition, output_schema(df, passthrough, returns)
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable,
    returns: str,
    order: Sequence[str] = (),
    deal_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Shuffle by `keys` and call `kernel(rows)` with an iterator over each group, sorted by `order`.

    `deal_by` overrides the partitioning to co-locate related groups. It must be a function of
    the keys.
    """
    key_indices = [df.columns.index(name) for name in keys]

    def process_partition(rows):
        for key, group in groupby(rows, lambda row: [row[i] for i in key_indices]):
            for result in kernel(group):
                yield (*key, *result)

    sorted_df = df.repartition(*(deal_by or keys)).sortWithinPartitions(*keys, *order)
    return map_partitions(
        sorted_df, process_partition, output_schema(df, keys, returns)
    )


def map_partitions(df: DataFrame, kernel: Callable, schema: StructType) -> DataFrame:
    """Call `kernel(rows)` with an iterator over each partition."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches):
        rows = (row for batch in batches for row in read_rows(batch))
        return write_batches(kernel(rows), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def pack_by_key(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect non-key columns into arrays by key within each batch, so fewer rows are shuffled."""
    value_types = {name: kind for name, kind in cells.dtypes if name not in keys}

    def pack_batches(batches):
        for batch in batches:
            groups = pa.table(batch).group_by(list(keys), use_threads=False)
            packed = groups.aggregate([(name, "list") for name in value_types])
            yield from packed.rename_columns(
                {f"{n}_list": n for n in value_types}
            ).to_batches()

    array_ddl = ", ".join(f"{name} array<{kind}>" for name, kind in value_types.items())
    return cells.mapInArrow(pack_batches, output_schema(cells, keys, array_ddl))


def pack_and_checkpoint(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack narrow numeric rows with `pack_by_key` and checkpoint the result.

    Spark recomputes the batch size after every row, which for narrow rows costs more than sending
    them. Batches are therefore limited by row count instead, unless the input plan has another
    Python stage: the setting applies to the whole job, and that stage may read whole images.
    """
    with overridden(
        cells.sparkSession, {} if _has_python_stage(cells) else ARROW_BATCH_LIMITS
    ):
        return checkpoint(pack_by_key(cells, keys))


def _has_python_stage(df: DataFrame) -> bool:
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    return any(keyword in plan.getvalue() for keyword in ("Arrow", "Pandas", "Python"))


def output_schema(
    df: DataFrame, passthrough: Sequence[str], returns: str
) -> StructType:
    """Build a schema from the `passthrough` columns of `df` followed by the DDL string `returns`."""
    passthrough_fields = [df.schema[name] for name in passthrough]
    return StructType([*passthrough_fields, *StructType.fromDDL(returns)]).toNullable()


def to_arrays(list_array: pa.ListArray) -> list[np.ndarray | None]:
    """Return one NumPy view per row of an Arrow list column."""
    values = list_array.values
    if values.null_count and pa.types.is_integer(values.type):
        values = values.fill_null(NO_DATA)
    flat = values.to_numpy(zero_copy_only=False)
    spans = pairwise(list_array.offsets.to_numpy().tolist())
    validity = list_array.is_valid().to_numpy(zero_copy_only=False).tolist()
    return [
        flat[a:b] if valid else None
        for (a, b), valid in zip(spans, validity, strict=True)
    ]


def from_arrays(arrays: Sequence[np.ndarray | None], kind: pa.ListType) -> pa.ListArray:
    """Build an Arrow list column that holds each array in row-major order.

    For a nested list type, the inner lists run along the last axis of each array.
    """
    non_null = [array for array in arrays if array is not None]
    values = pa.array(np.concatenate(non_null, axis=None), from_pandas=True)
    lengths = [0 if array is None else array.size for array in arrays]
    if pa.types.is_list(kind.value_type):
        lengths = [0 if array is None else array[..., 0].size for array in arrays]
        widths = [0 if array is None else array.shape[-1] for array in arrays]
        values = pa.ListArray.from_arrays(
            _build_offsets(np.repeat(widths, lengths)), values
        )
    null_mask = pa.array([array is None for array in arrays])
    cast_values = values.cast(kind.value_type)
    return pa.ListArray.from_arrays(
        _build_offsets(lengths), cast_values, kind, mask=null_mask
    )


def _build_offsets(lengths: Sequence[int]) -> pa.Array:
    return pa.array(np.append(0, np.cumsum(lengths)), pa.int32())


def read_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Convert an Arrow batch to the named tuples that kernels read."""
    names = batch.schema.names
    columns = [_read_column(name, batch.column(name)) for name in names]
    return map(_row_type(*names)._make, zip(*columns, strict=True))


@cache
def _row_type(*names: str) -> type:
    return namedtuple("Row", names, rename=True)


def _read_column(name: str, values: pa.Array) -> list:
    if not (
        pa.types.is_list(values.type) and pa.types.is_primitive(values.type.value_type)
    ):
        return values.to_pylist()
    arrays = to_arrays(values)
    if name in GEOMETRY_COLUMNS:
        return [None if array is None else tuple(array.tolist()) for array in arrays]
    return arrays


def write_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Convert a stream of tuples to Arrow batches of bounded size."""
    variable_width_indices = [
        i
        for i, field in enumerate(schema)
        if not pa.types.is_primitive(field.type) and field.name not in GEOMETRY_COLUMNS
    ]
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += ROW_OVERHEAD_BYTES + sum(
            _estimate_size(row[i]) for i in variable_width_indices
        )
        if buffered_bytes >= BATCH_BYTES:
            yield write_batch(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield write_batch(buffer, schema)


def _estimate_size(value) -> int:
    if isinstance(value, np.ndarray):
        return value.nbytes
    if isinstance(value, list) and value:
        return len(value) * _estimate_size(value[0])
    return len(value) if isinstance(value, bytes | str) else 8


def write_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert tuples to a single Arrow batch, raising if they do not match the schema."""
    columns = []
    for field, values in zip(schema, zip(*rows, strict=True), strict=True):
        if isinstance(next((v for v in values if v is not None), None), np.ndarray):
            columns.append(from_arrays(values, field.type))
        else:
            columns.append(pa.array(values, field.type, from_pandas=True))
    return pa.RecordBatch.from_arrays(columns, schema=schema)
