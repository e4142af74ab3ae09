"""Multi-column Hilbert curve sharding in pure Spark SQL.

Rows that are close on the curve are close in every column, so each shard has a small bounding box
and a filter on any of the columns can skip most files.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType

from lumatile.llm.batches import unique_column_name
from lumatile.operators.staging import checkpoint

MAX_DIMENSIONS = 5

# monotonically_increasing_id() stores the row's position within its partition in this many low
# bits, and the partition ID in the bits above.
POSITION_BITS = 33


def hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    ties: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add `curve_index`, a zero-based `shard` and `slot`, the zero-based row number in the shard.

    Each dimension, of any orderable type, is bucketed into 2**bits cells with roughly equal row
    counts; nulls go in the first cell. Rows are sorted by Hilbert index and then by the tiebreaker
    columns `ties`, which also spreads a skewed cell across tasks. Shard sizes differ by at most one
    row, and rows with equal sort keys get adjacent positions. Existing columns with the three
    output names are overwritten, all others pass through regardless of size, and empty input
    returns no rows.

    The input is scanned several times, so checkpoint it first if it is expensive to compute.
    """
    if not (1 <= len(dimensions) <= MAX_DIMENSIONS and 0 < bits <= 12 and n_shards > 0):
        raise ValueError(
            f"need 1 to {MAX_DIMENSIONS} dimensions, 1 to 12 bits and a shard"
        )
    cell_cols = [
        unique_column_name(df, f"cell{axis}") for axis in range(len(dimensions))
    ]
    index_col, row_id_col, rank_col = (
        unique_column_name(df, prefix) for prefix in ("index", "place", "rank")
    )

    indexed_df = df
    for dimension, cell_col in zip(dimensions, cell_cols):
        indexed_df = _quantise(
            indexed_df,
            dimension,
            _compute_cell_lower_bounds(df, dimension, bits),
            bits,
            cell_col,
        )
    indexed_df = with_curve_index(indexed_df, cell_cols, bits, index_col).drop(
        *cell_cols
    )
    sorted_df = indexed_df.repartitionByRange(index_col, *ties).sortWithinPartitions(
        index_col, *ties
    )
    sorted_df = checkpoint(
        sorted_df.withColumn(row_id_col, monotonically_increasing_id())
    )

    partition_offset, n_rows = _compute_partition_offsets(
        sorted_df, shiftright(row_id_col, POSITION_BITS), lit(1)
    )
    shard_expr = f"({rank_col} * {n_shards} div {n_rows})"
    first_rank_expr = f"(({shard_expr} * {n_rows} + {n_shards - 1}) div {n_shards})"
    return (
        sorted_df.withColumn(
            rank_col, partition_offset + col(row_id_col) % (1 << POSITION_BITS)
        )
        .withColumns(
            {
                "curve_index": col(index_col),
                "shard": expr(f"int({shard_expr})"),
                "slot": expr(f"{rank_col} - {first_rank_expr}"),
            }
        )
        .drop(index_col, row_id_col, rank_col)
    )


def shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute shard pruning statistics: `n_rows`, and `min_`, `max_` and `nulls_` per dimension."""
    agg_exprs = [
        agg_expr.alias(f"{stat}_{dimension}")
        for dimension in dimensions
        for stat, agg_expr in (
            ("min", F.min(dimension)),
            ("max", F.max(dimension)),
            ("nulls", count_if(isnull(dimension))),
        )
    ]
    return sharded_df.groupBy("shard").agg(count("*").alias("n_rows"), *agg_exprs)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with one Hilbert index range per file."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def with_curve_index(
    df: DataFrame, cell_cols: Sequence[str], bits: int, output_col: str
) -> DataFrame:
    """Add the Hilbert index of `cell_cols`, which hold integer coordinates in [0, 2**bits)."""
    n = len(cell_cols)
    state_col = unique_column_name(df, "step")
    transitions = expr(f"array({', '.join(map(str, _build_hilbert_transitions(n)))})")
    df = df.withColumns({state_col: lit(0), output_col: lit(0).cast("long")})
    for level in reversed(range(bits)):
        corner_expr = " + ".join(
            f"shiftleft(getbit(`{c}`, {level}), {axis})"
            for axis, c in enumerate(cell_cols)
        )
        df = df.withColumn(
            state_col, transitions[expr(f"({state_col} & {-1 << n}) + {corner_expr}")]
        )
        df = df.withColumn(
            output_col, shiftleft(output_col, n) + col(state_col) % (1 << n)
        )
    return df.drop(state_col)


def _build_hilbert_transitions(n: int) -> list[int]:
    """Build the n-dimensional Hilbert curve transition table (Hamilton and Rau-Chaplin 2008).

    A state is the corner at which the curve enters a cube and the axis along which it exits.
    The table is indexed by state and sub-cube. Each value packs the next state into the high bits
    and the sub-cube's rank along the curve into the low n bits.
    """
    n_corners = 1 << n
    gray_to_rank = {rank ^ rank >> 1: rank for rank in range(n_corners)}

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift % n | corner >> (n - shift % n)) % n_corners

    def compute_transition(axis: int, entry: int, corner: int) -> int:
        rank = gray_to_rank[rotate_left(corner ^ entry, -axis - 1)]
        if rank == 0:
            return ((axis + 1) % n * n_corners + entry) * n_corners
        even, odd = (rank - 1) & ~1, (rank - 1) | 1
        entry ^= rotate_left(even ^ even >> 1, axis + 1)
        axis += (odd ^ (odd + 1)).bit_length()
        return (axis % n * n_corners + entry) * n_corners + rank

    return [
        compute_transition(a, e, corner)
        for a in range(n)
        for e in range(n_corners)
        for corner in range(n_corners)
    ]


def _compute_cell_lower_bounds(df: DataFrame, dimension: str, bits: int) -> Column:
    """Return an array of each cell's minimum value, computed from exact counts over all rows.

    Empty cells are backfilled from the next non-empty cell.
    """
    counts_df = (
        df.groupBy(col(dimension).alias("value")).count().where("value IS NOT NULL")
    )
    partitioned_df = counts_df.repartitionByRange("value").withColumn(
        "part", spark_partition_id()
    )
    partitioned_df = checkpoint(partitioned_df)
    partition_offset, n_rows = _compute_partition_offsets(
        partitioned_df, col("part"), col("count")
    )
    cumulative_count = partition_offset + F.sum("count").over(
        Window.partitionBy("part").orderBy("value")
    )
    cell = floor((cumulative_count - col("count") / 2) / n_rows * (1 << bits))
    min_by_cell = dict(
        partitioned_df.withColumn("cell", cell)
        .groupBy("cell")
        .agg(F.min("value"))
        .collect()
    )

    reversed_mins = (min_by_cell.get(cell) for cell in reversed(range(1 << bits)))
    lower_bounds = list(
        accumulate(reversed_mins, lambda acc, x: acc if x is None else x)
    )
    return lit(lower_bounds[::-1]).cast(ArrayType(counts_df.schema["value"].dataType))


def _quantise(
    df: DataFrame, dimension: str, floors: Column, bits: int, output_col: str
) -> DataFrame:
    """Assign each value to a cell by binary search over the lower bounds, one bit per step."""
    df = df.withColumn(output_col, lit(0))
    for level in reversed(range(bits)):
        candidate_cell = col(output_col) + (1 << level)
        meets_bound = col(dimension) >= floors[candidate_cell]
        df = df.withColumn(
            output_col, when(meets_bound, candidate_cell).otherwise(col(output_col))
        )
    return df


def _compute_partition_offsets(
    df: DataFrame, part: Column, weight: Column
) -> tuple[Column, int]:
    """Return the summed weight of the partitions before each row's, and the total (at least 1).

    Collects one value per partition to the driver.
    """
    weight_by_partition = dict(df.groupBy(part).agg(F.sum(weight)).collect())
    weights = (
        weight_by_partition.get(i, 0)
        for i in range(max(weight_by_partition, default=0) + 1)
    )
    offsets = list(accumulate(weights, initial=0))
    offsets_array = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    return offsets_array[part.cast("int")], max(offsets[-1], 1)
