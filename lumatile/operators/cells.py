"""Array algebra on cell tables: one row per cell, with keys, integer coordinates and values.

Empty cells have no row. Projection, filtering and bag union need no dedicated operators: use
`select`, `where` and `unionByName`.
"""

from collections.abc import Mapping, Sequence
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    stddev_samp,
)

from lumatile.functions import ColumnLike, column
from lumatile.functions.indexing import ravel, unravel_index
from lumatile.functions.pixels import finite_or_null
from lumatile.operators.staging import StagedTable, stage


def build_grid(
    spark: SparkSession, shape: Mapping[str, int], **values: Column
) -> DataFrame:
    """Build a dense grid over the named axes, with values computed from the coordinates."""
    coordinates = unravel_index("id", list(shape.values()))
    axis_columns = [
        coordinate.alias(name)
        for coordinate, name in zip(coordinates, shape, strict=True)
    ]
    return spark.range(prod(shape.values())).select(*axis_columns).withColumns(values)


def subarray(
    cells: DataFrame,
    ranges: Mapping[str, tuple[ColumnLike, ColumnLike]],
    rebase: bool = True,
) -> DataFrame:
    """Crop axes to half-open ranges, which may differ by image; `rebase` makes them start at 0."""
    for axis, (start, stop) in ranges.items():
        cells = cells.where((col(axis) >= column(start)) & (col(axis) < column(stop)))
    if not rebase:
        return cells
    dtypes = dict(cells.dtypes)
    return cells.withColumns(
        {
            axis: (col(axis) - column(span[0])).cast(dtypes[axis])
            for axis, span in ranges.items()
        }
    )


def reshape(
    cells: DataFrame, source: Mapping[str, ColumnLike], target: Mapping[str, ColumnLike]
) -> DataFrame:
    """Re-index cells from the `source` axes to the `target` axes, given by name and length.

    Listing the source axes in a different order from their storage order transposes the array.
    The flat index is kept as `pos`. No shuffle is required.
    """
    flat = cells.withColumn("pos", ravel(list(source), list(source.values()))).drop(
        *source
    )
    return flat.withColumns(
        dict(zip(target, unravel_index("pos", list(target.values())), strict=True))
    )


def concat(arrays: Sequence[DataFrame], keys: Sequence[str], axis: str) -> DataFrame:
    """Concatenate arrays along an existing axis, separately for each key.

    Rows may be cells or whole slices. Lengths are computed from the key and axis columns only.
    """
    result = arrays[0]
    for next_array in arrays[1:]:
        lengths = stage(result.groupBy(*keys).agg((F.max(axis) + 1).alias("shift")))
        shifted = next_array.join(lengths.side(), list(keys), "left").withColumn(
            axis, col(axis) + coalesce("shift", lit(0))
        )
        result = result.unionByName(shifted.drop("shift"))
    return result


def stack(cells: DataFrame, layer: str, axis: str, start: int = 0) -> DataFrame:
    """Add an axis that numbers the distinct values of the column `layer` consecutively."""
    numbered = number_rows(cells.select(layer).distinct(), [], [layer], axis, start)
    return cells.join(numbered.side(), layer)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    start: int = 0,
) -> StagedTable:
    """Assign ordered row numbers within each key, without moving all of its rows to one task.

    Rows are range-partitioned and numbered locally. Offsets then come from a running total over
    just one count per partition and key.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    indexed = stage(
        sorted_df.withColumns(
            {"part": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    counts = indexed.table.groupBy(*keys, "part").agg(
        count("*").alias("length"), F.min("place").alias("first_place")
    )
    preceding_rows = F.sum("length").over(
        Window.partitionBy(*keys).orderBy("part")
    ) - col("length")
    offsets = counts.select(
        *keys, "part", (preceding_rows - col("first_place") + start).alias("shift")
    )
    numbered = indexed.table.join(offsets, [*keys, "part"]).select(
        *df.columns, (col("place") + col("shift")).alias(output_col)
    )
    return StagedTable(numbered, indexed.rows, {})


def merge(
    cells: DataFrame, keys: Sequence[str], priority: str, values: Sequence[str]
) -> DataFrame:
    """Overlay sparse arrays, keeping the row with the highest `priority` for each cell.

    Priorities must be distinct within a cell. `n_candidates` counts the input rows per cell.
    """
    return cells.groupBy(*keys).agg(
        F.max(priority).alias(priority),
        *(max_by(name, priority).alias(name) for name in values),
        count("*").alias("n_candidates"),
    )


def reduce_axis(cells: DataFrame, keys: Sequence[str], value: str = "v") -> DataFrame:
    """Compute summary statistics of the finite values over every axis that is not in `keys`."""
    samples = cells.select(*keys, finite_or_null(value).alias("sample"))
    return samples.groupBy(*keys).agg(
        count("sample").alias("n_samples"),
        avg("sample").alias(f"mean_{value}"),
        stddev_samp("sample").alias(f"stdev_{value}"),
        F.min("sample").alias(f"min_{value}"),
        F.max("sample").alias(f"max_{value}"),
        F.sum("sample").alias(f"sum_{value}"),
    )


def matmul(
    cells: DataFrame, row_keys: Sequence[str], value: str, factors: Sequence[str]
) -> DataFrame:
    """Multiply a tall matrix by a narrow one.

    `row_keys` identifies a row of the left matrix. Each of its cells holds the matching row of
    the right matrix in the `factors` columns. Returns the row keys, `col_no` and `product`.
    """
    sums = [F.sum(col(value) * col(factor)) for factor in factors]
    products = cells.groupBy(*row_keys).agg(array(*sums).alias("products"))
    return products.select(*row_keys, posexplode("products").alias("col_no", "product"))
