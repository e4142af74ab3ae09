"""Image operations exposed as Spark SQL functions.

| Function                            | Result                                             |
| ----------------------------------- | -------------------------------------------------- |
| `image_mean(data)`                  | the mean of an array                               |
| `noise_level(data, shape)`          | a volume's noise level                             |
| `split_blocks(data, shape, parts)`  | an array of (origin, shape, data), one per block   |
| `fractional_anisotropy(l1, l2, l3)` | the anisotropy of a tensor with these eigenvalues  |
| `design_row(bval, gx, gy, gz)`      | the seven regressors of the tensor model           |

Register user-defined table functions (UDTFs) and aggregates with `register_table_function`,
`register_table_operator` and `register_aggregate`.
"""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator
from math import prod

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, arrow_udtf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lumatile.operators.aggregates import Aggregate
from lumatile.operators.arrow import (
    limit_arrow_batch_size,
    from_arrays,
    read_rows,
    to_arrays,
    write_batch,
    write_batches,
)
from lumatile.operators.mri.gradients import DESIGN_MATRIX_TERMS
from lumatile.operators.stencils import noise_level
from lumatile.operators.tiles import BOX_SCHEMA, block_grid, pieces

SQL_DEFINITIONS = [
    """image_mean(data ARRAY<DOUBLE>) RETURNS DOUBLE
       RETURN try_divide(aggregate(data, 0D, (total, v) -> total + v), size(data))""",
    """fractional_anisotropy(l1 DOUBLE, l2 DOUBLE, l3 DOUBLE) RETURNS DOUBLE
       RETURN if(l1 * l1 + l2 * l2 + l3 * l3 = 0, 0D,
                 sqrt((pow(l1 - l2, 2) + pow(l2 - l3, 2) + pow(l3 - l1, 2))
                      / (l1 * l1 + l2 * l2 + l3 * l3) / 2))""",
    f"""design_row(bval DOUBLE, gx DOUBLE, gy DOUBLE, gz DOUBLE) RETURNS ARRAY<DOUBLE>
        RETURN array({", ".join(DESIGN_MATRIX_TERMS.values())})""",
]

Image = namedtuple("Image", "extent origin shape data")


def register_functions(spark: SparkSession) -> None:
    """Register the image functions for use in this session's SQL queries."""
    limit_arrow_batch_size(spark)
    for definition in SQL_DEFINITIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
    spark.udf.register("noise_level", arrow_udf(_estimate_noise_levels, "double"))
    blocks_type = f"array<struct<{BOX_SCHEMA}, data array<double>>>"
    spark.udf.register("split_blocks", arrow_udf(_split_into_blocks, blocks_type))


def register_table_function(
    spark: SparkSession,
    name: str,
    fn: Callable[[tuple], Iterable[tuple]],
    input_ddl: str,
    output_ddl: str,
) -> None:
    """Register `fn` as a UDTF, called as in `FROM volumes, LATERAL name(shape, data)`.

    As in `user_functions.flat_map_images`, `fn` receives one named tuple, here with the arguments
    declared in `input_ddl`, and yields tuples matching `output_ddl`. Output rows are numbered from 0
    in `piece_no`. Spark converts a UDTF's array arguments element by element, at about a microsecond
    each, so `register_table_operator` is faster when `fn` does little work.
    """
    limit_arrow_batch_size(spark)
    input_schema = to_arrow_schema(StructType.fromDDL(input_ddl))

    class FlatMapUDTF:
        def eval(self, *args):
            (image,) = read_rows(write_batch([args], input_schema))
            for piece_no, piece in enumerate(fn(image)):
                yield piece_no, *map(_to_python_value, piece)

    # Without Arrow, Spark would send images in batches of 100 regardless of their size.
    udtf = F.udtf(FlatMapUDTF, returnType=f"piece_no int, {output_ddl}", useArrow=True)
    spark.udtf.register(name, udtf.asDeterministic())


def register_table_operator(
    spark: SparkSession,
    name: str,
    fn: Callable[[tuple], Iterable[tuple]],
    output_ddl: str,
    passthrough_ddl: str = "",
) -> None:
    """Register `fn` as a UDTF over every row of a table or query, as in `FROM name(TABLE(tiles))`.

    `fn` is a kernel as described in `operators.arrow`, so it receives zero-copy arrays and its
    results are streamed in batches of bounded size. Each result is prefixed with the input columns
    declared in `passthrough_ddl`.
    """
    limit_arrow_batch_size(spark)
    passthrough_schema = (
        StructType.fromDDL(passthrough_ddl) if passthrough_ddl else StructType()
    )
    output_schema = StructType([*passthrough_schema, *StructType.fromDDL(output_ddl)])
    passthrough_cols = passthrough_schema.names
    arrow_schema = to_arrow_schema(output_schema)

    def process_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row in read_rows(batch):
            passthrough_values = [
                row[batch.schema.names.index(col_name)] for col_name in passthrough_cols
            ]
            for result in fn(row):
                yield *passthrough_values, *result

    class TableOperatorUDTF:
        def eval(self, batch: pa.RecordBatch):
            yield from write_batches(process_batch(batch), arrow_schema)

    spark.udtf.register(
        name, arrow_udtf(TableOperatorUDTF, returnType=output_schema).asDeterministic()
    )


def register_aggregate(
    spark: SparkSession, name: str, aggregate: Aggregate, input_ddl: str
) -> None:
    """Register `aggregate` as a SQL aggregate function over the arguments declared in `input_ddl`.

    `name(...)` returns a struct of the aggregate's columns and loads a whole group into one task.
    For arbitrarily large groups, use the partial aggregates `name_state(...)` and `name_merge(state)`
    with the scalar function `name_finish(state)`. Nest them to as many levels as needed:

        SELECT subject_id, name_finish(name_merge(state))
        FROM (SELECT subject_id, name_state(data) AS state FROM v GROUP BY subject_id, vol div 16)
        GROUP BY subject_id

    A null state is treated as empty.
    """
    limit_arrow_batch_size(spark)
    input_schema = to_arrow_schema(StructType.fromDDL(input_ddl))
    output_schema = to_arrow_schema(StructType.fromDDL(aggregate.returns))

    def build_state(args: Iterable[pa.Array]):
        typed_args = [
            values.cast(field.type)
            for values, field in zip(args, input_schema, strict=True)
        ]
        return aggregate.state_of(
            read_rows(pa.record_batch(typed_args, schema=input_schema))
        )

    def finalize_states(states: Iterable) -> pa.Array:
        return write_batch(
            list(map(aggregate.finish, states)), output_schema
        ).to_struct_array()

    def aggregate_udf(*args: pa.Array) -> pa.Scalar:
        return finalize_states([build_state(args)])[0]

    def state_udf(*args: pa.Array) -> bytes:
        return cloudpickle.dumps(build_state(args))

    def merge_udf(states: pa.Array) -> bytes:
        return cloudpickle.dumps(
            aggregate.merged(state.as_py() for state in states.drop_null())
        )

    def finish_udf(states: pa.Array) -> pa.Array:
        return finalize_states(
            aggregate.merged(filter(None, [state.as_py()])) for state in states
        )

    spark.udf.register(name, arrow_udf(aggregate_udf, aggregate.returns))
    spark.udf.register(f"{name}_state", arrow_udf(state_udf, "binary"))
    spark.udf.register(f"{name}_merge", arrow_udf(merge_udf, "binary"))
    spark.udf.register(f"{name}_finish", arrow_udf(finish_udf, aggregate.returns))


def _to_python_value(value):
    """Convert a kernel output value for a UDTF: arrays become lists and NaN becomes null."""
    if isinstance(value, np.ndarray | np.generic | float):
        array = np.asarray(value)
        nullable = (
            np.where(np.isnan(array), None, array) if array.dtype.kind == "f" else array
        )
        return nullable.ravel().tolist() if nullable.ndim else nullable.item()
    return [_to_python_value(item) for item in value] if type(value) is tuple else value


def _estimate_noise_levels(data: pa.Array, shape: pa.Array) -> pa.Array:
    levels = [
        None if image is None else noise_level(image.data.reshape(image.shape))
        for image in _iter_images(data, shape)
    ]
    return pa.array(levels, pa.float64())


def _split_into_blocks(data: pa.Array, shape: pa.Array, parts: pa.Array) -> pa.Array:
    blocks_per_image = [
        [] if image is None else list(pieces(image, block_grid(n)))
        for image, n in zip(_iter_images(data, shape), parts.to_pylist(), strict=True)
    ]
    all_blocks = [block for image_blocks in blocks_per_image for block in image_blocks]
    int_list_type = pa.list_(pa.int32())
    float_list_type = pa.list_(pa.float64())
    fields = {
        "origin": pa.array([block.origin for block in all_blocks], int_list_type),
        "shape": pa.array([block.shape for block in all_blocks], int_list_type),
        "data": (
            from_arrays([b.data for b in all_blocks], float_list_type)
            if all_blocks
            else pa.array([], float_list_type)
        ),
    }
    offsets = pa.array(np.cumsum([0, *map(len, blocks_per_image)]), pa.int32())
    block_structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, block_structs)


def _iter_images(data: pa.Array, shape: pa.Array) -> Iterator[Image | None]:
    """Yield an `Image` per row, or None if the row is invalid.

    Like built-in SQL functions, the UDFs then return null (or no blocks) instead of raising.
    """
    for values, extent in zip(to_arrays(data), shape.to_pylist(), strict=True):
        is_valid = (
            values is not None
            and extent
            and all(extent)
            and prod(extent) == values.size
        )
        yield Image(extent, [0] * len(extent), extent, values) if is_valid else None
