"""Apply user-defined Python functions to images: map, flat map and fold.

A function receives each row as a named tuple whose planes are flat NumPy arrays, with NaN for
missing values; `tiles.get_plane_array(row)` reshapes a plane. Results are tuples that match a DDL
schema. For neighbourhood functions see `stencils.map_tiles`.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lumatile.operators.arrow import GEOMETRY_COLUMNS, map_groups, map_rows, write_batch
from lumatile.operators.tiles import Grid, cut_tiles


def map_images(
    images: DataFrame, keys: Sequence[str], fn: Callable[[tuple], tuple], schema: str
) -> DataFrame:
    """Apply `fn` to every image, recording errors per row instead of failing the job.

    Returns the keys, `failed`, the columns of `schema` and `message`. A result that does not
    match the schema also marks its row as failed. `MemoryError` is re-raised for Spark to retry,
    because it depends on the executor rather than on the image.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def try_apply(image):
        try:
            result = tuple(fn(image))
            write_batch([result], arrow_schema)
        except MemoryError:
            raise
        except Exception as error:
            yield True, *[None] * len(arrow_schema), f"{type(error).__name__}: {error}"
        else:
            yield False, *result, None

    return map_rows(
        images, try_apply, f"failed boolean, {schema}, message string", keys
    )


def flat_map_images(
    images: DataFrame,
    keys: Sequence[str],
    fn: Callable[[tuple], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Expand every image into the rows that `fn` yields, indexed from 0 in `piece_no`."""

    def apply_with_index(image):
        return ((index, *row) for index, row in enumerate(fn(image)))

    return map_rows(images, apply_with_index, f"piece_no int, {schema}", keys)


@dataclass(frozen=True)
class Fold:
    """An ordered reduction: start(first tile), update(state, next tile) and finish(state)."""

    start: Callable[[tuple], Any]
    update: Callable[[Any, tuple], Any]
    finish: Callable[[Any], tuple]


def fold_images(
    images: DataFrame,
    keys: Sequence[str],
    order_col: str,
    fold: Fold,
    schema: str,
    grid: Grid,
) -> DataFrame:
    """Fold each key's images in ascending `order_col`, separately for every tile of the grid.

    A fold need not be associative, so the sequence is never split. The work is partitioned
    spatially instead, and tiles are streamed one at a time. Returns one row per key and tile.
    """

    def fold_tiles(tiles):
        yield fold.finish(reduce(fold.update, tiles, fold.start(next(tiles))))

    return map_groups(
        cut_tiles(images, grid),
        [*keys, *GEOMETRY_COLUMNS],
        fold_tiles,
        schema,
        [order_col],
    )
