"""Conversions between flat indices, coordinates and blocks, in row-major order."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, least, lit, when

from lumatile.functions import ColumnLike, column


def div(dividend: ColumnLike, divisor: ColumnLike) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", column(dividend), column(divisor))


def ravel(coordinates: Sequence[ColumnLike], shape: Sequence[ColumnLike]) -> Column:
    """Convert coordinates to a bigint flat index."""
    flat_index = column(coordinates[0]).cast("long")
    for coordinate, length in zip(coordinates[1:], shape[1:], strict=True):
        flat_index = flat_index * column(length) + column(coordinate)
    return flat_index


def unravel_index(flat_index: ColumnLike, shape: Sequence[ColumnLike]) -> list[Column]:
    """Convert a flat index to int coordinates."""
    quotient, coordinates = column(flat_index), []
    for length in reversed(shape[1:]):
        coordinates.append((quotient % column(length)).cast("int"))
        quotient = div(quotient, length)
    return [quotient.cast("int"), *reversed(coordinates)]


def matches_shape(count: ColumnLike, shape: Sequence[ColumnLike]) -> Column:
    """Check whether `count` equals the product of the shape, using doubles to avoid overflow."""
    expected_count = lit(1.0)
    for length in shape:
        expected_count = expected_count * column(length)
    return column(count).eqNullSafe(expected_count)


def block_index(coordinate: ColumnLike, length: ColumnLike, num_blocks: int) -> Column:
    """Return a coordinate's block index on an evenly split axis; the last block gets the remainder."""
    block_size = div(length, num_blocks)
    last_block = lit(num_blocks - 1)
    return (
        when(block_size > 0, least(div(coordinate, block_size), last_block))
        .otherwise(last_block)
        .cast("int")
    )


def block_id(
    coordinates: Sequence[ColumnLike], shape: Sequence[ColumnLike], blocks_per_axis: int
) -> Column:
    """Return the flat index of the block that contains the given coordinates."""
    indices = [
        block_index(c, n, blocks_per_axis)
        for c, n in zip(coordinates, shape, strict=True)
    ]
    return ravel(indices, [blocks_per_axis] * len(indices)).cast("int")


def components(array_col: str, names: Sequence[str]) -> list[Column]:
    """Unpack a short array column, such as a tile's origin, into named columns."""
    return [col(array_col)[axis].alias(name) for axis, name in enumerate(names)]
