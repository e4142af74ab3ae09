"""Helpers for running kernels over Arrow batches bounded by byte size rather than row count."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lumatile.llm.arrays import lengths_to_offsets, run_offsets

# Keep slices small: a kernel's intermediate arrays are tens of times larger than its input text.
SLICE_BYTES = 2 << 20
ROW_OVERHEAD_BYTES = 256


def text_of(name: str) -> Column:
    """Return a text column as non-null, valid UTF-8, which is what kernels expect."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for n in count() if (name := f"{prefix}_{n}") not in existing_names
    )


def iter_slices(column: pa.Array) -> Iterator[slice]:
    """Split a string or list column into slices of about SLICE_BYTES, never splitting a row."""
    if pa.types.is_list(column.type):
        sizes = 8 * pc.list_value_length(column).fill_null(0).to_numpy().astype(
            np.int64
        )
    else:
        sizes = pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    boundaries = run_offsets(
        lengths_to_offsets(sizes + ROW_OVERHEAD_BYTES)[:-1] // SLICE_BYTES
    )
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def add_columns(
    df: DataFrame, kernel: Callable, schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns of `schema`, which `kernel` computes from slices of the input columns.

    Only the input columns are serialized to Python, and the first one determines the slice size.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    def apply_kernel(*columns: pa.Array) -> Iterator[pa.Array]:
        for row_slice in iter_slices(columns[0]):
            results = zip(
                kernel(*(column[row_slice] for column in columns)),
                arrow_fields,
                strict=True,
            )
            arrays = [pa.array(values).cast(field.type) for values, field in results]
            yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def map_single_column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield from apply_kernel(column)

    def map_multiple_columns(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            yield from apply_kernel(*columns)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its output.
    udf = arrow_udf(
        map_multiple_columns if inputs[1:] else map_single_column, output_schema
    ).asNondeterministic()
    result_col = unique_column_name(df, "result")
    new_columns = {name: col(result_col)[name] for name in output_schema.names}
    return (
        df.withColumn(result_col, udf(*inputs))
        .withColumns(new_columns)
        .drop(result_col)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by integer keys to about `target_bytes`, never splitting a group."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        chunk_rows = max(1, batch.num_rows * target_bytes // max(8 * batch.nbytes, 1))
        for start in range(0, batch.num_rows, chunk_rows):
            chunk = batch.slice(start, chunk_rows)
            if buffered_bytes >= target_bytes:
                last_key = [buffer[-1][key][-1].as_py() for key in keys]
                key_matches = [
                    chunk[key].to_numpy() == value for key, value in zip(keys, last_key)
                ]
                group_end = int(np.logical_and.reduce(key_matches).sum())
                if group_end < chunk.num_rows:
                    yield pa.concat_batches([*buffer, chunk.slice(0, group_end)])
                    buffer, buffered_bytes, chunk = [], 0, chunk.slice(group_end)
            buffer.append(chunk)
            buffered_bytes += chunk.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def cache_per_worker(
    spark: SparkSession, build: Callable, *arguments
) -> Callable[[], Any]:
    """Return a getter that calls `build(*arguments)` once per Python worker and caches the result.

    The arguments are broadcast, so they must be plain data of a fixed size, such as a vocabulary.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_build():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(*cache["arguments"])
        return cache["built"]

    return get_or_build
