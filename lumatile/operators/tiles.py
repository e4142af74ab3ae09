"""Images as tables of dense tiles, and conversions between tile layouts.

A tile row has three int arrays, `extent` (the whole image's shape), `origin` and `shape`, and
one or more *planes*: flat arrays in row-major order. The default plane is `data`. A whole image
is a tile that fills its extent. All other columns are labels, which are passed through unchanged.

A tile cut with a halo keeps the origin and shape of its core, while its data also covers the
halo, clipped to the image bounds.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise, product
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    when,
)

from lumatile.functions import ColumnLike, column
from lumatile.functions.indexing import block_id, ravel
from lumatile.model import NO_DATA
from lumatile.operators.arrow import (
    GEOMETRY_COLUMNS,
    pack_by_key,
    map_groups,
    map_partitions,
    map_rows,
    output_schema,
)

BOX_SCHEMA = "origin array<int>, shape array<int>"

# Side lengths of 3-D tiles. Each divides the previous, so finer tiles never straddle coarser ones.
CUBE_SIDES = (48, 24, 12, 6, 3, 1)
CUBE_SIDE = CUBE_SIDES[0]
# Side length of 2-D tiles. Rows of a few megabytes keep the JVM's buffers small.
SQUARE_SIDE = 512
# Maximum number of values in one group when a tile is gathered across images.
GROUP_VALUES = 4 << 20
# Maximum number of values that a task buffers as partial sums before flushing them to the shuffle.
COMBINE_VALUES = 16 << 20
# Maximum number of buffered groups, so that small ones do not accumulate long after their last row.
COMBINE_GROUPS = 256
ZIP_LENGTH = 1 << 14

# numpy.pad arguments for each way of padding beyond the image edge.
PADDING_MODES = {
    "zero": {"mode": "constant"},
    "missing": {"mode": "constant", "constant_values": np.nan},
    "mirror": {"mode": "reflect"},
    "symmetric": {"mode": "symmetric"},
}

# A grid maps a tile to its split points along each axis, in image coordinates, including both ends.
Grid = Callable[[tuple], list[list[int]]]


def cube_grid(side: int | str) -> Grid:
    """Return a grid of cubes, clipped at the far edges. `side` is a length or a column name."""

    def get_boundaries(tile):
        step = getattr(tile, side) if isinstance(side, str) else side
        return [
            [
                start,
                *range((start // step + 1) * step, start + length, step),
                start + length,
            ]
            for start, length in zip(tile.origin, tile.shape, strict=True)
        ]

    return get_boundaries


def block_grid(parts: int) -> Grid:
    """Return a grid of `parts` blocks per axis of a whole image; the last takes the remainder."""
    return lambda tile: [
        [*(i * (n // parts) for i in range(parts)), n] for n in tile.extent
    ]


def cube_side_expr(depth: ColumnLike) -> Column:
    """Return the largest cube side at which `depth` tiles together stay within GROUP_VALUES.

    Keys with more images get smaller tiles, which spreads a hot key across many tasks.
    """
    candidates = [
        when(column(depth) <= GROUP_VALUES // side**3, side) for side in CUBE_SIDES[:-1]
    ]
    return coalesce(*candidates, lit(CUBE_SIDES[-1]))


def cube_side(depth: int) -> int:
    """Return the same side as `cube_side_expr`, in plain Python for use inside kernels."""
    return next(
        (side for side in CUBE_SIDES if depth * side**3 <= GROUP_VALUES), CUBE_SIDES[-1]
    )


def as_tiles(images: DataFrame, extent: Sequence[ColumnLike]) -> DataFrame:
    """Add the tile geometry columns to rows that each hold one whole image."""
    shape = array(*(column(length) for length in extent))
    origin = array_repeat(lit(0), len(extent))
    return images.withColumns({"extent": shape, "origin": origin, "shape": shape})


def cut_tiles(
    tiles: DataFrame, grid: Grid, halo: int = 0, padding: str | None = None
) -> DataFrame:
    """Split the `data` plane along a grid, without a shuffle.

    A halo can only be cut from whole images. If `padding` is set, the halo is padded to its full
    width where it extends outside the image.
    """

    def split_tile(tile):
        for subtile in pieces(tile, grid, halo):
            yield subtile.origin, subtile.shape, (
                pad_tile(subtile, halo, padding) if padding else subtile.data
            )

    return map_rows(
        tiles,
        split_tile,
        f"{BOX_SCHEMA}, {plane_ddl(tiles, ['data'])}",
        get_label_columns(tiles),
    )


def split_blocks(images: DataFrame, parts: int, rank: int = 3) -> DataFrame:
    """Split whole images into `parts` blocks per axis and give each non-empty block an ID."""
    return with_block_id(cut_tiles(images, block_grid(parts)), parts, rank)


def with_block_id(tiles: DataFrame, parts: int, rank: int = 3) -> DataFrame:
    origin, extent = (
        [col(name)[i] for i in range(rank)] for name in ("origin", "extent")
    )
    return tiles.withColumn("block_id", block_id(origin, extent, parts))


def to_cells(
    tiles: DataFrame, labels: Sequence[str], axes: Sequence[str], **planes: str
) -> DataFrame:
    """Explode tiles to one row per cell: labels, image coordinates and a column per `name=plane`.

    Runs in generated JVM code without a shuffle. Floats are widened to double.
    """
    box_exprs = []
    coord_exprs = []
    flat_index = "position"
    for i, axis in reversed(list(enumerate(axes))):
        box_exprs += [f"origin[{i}] AS start_{i}", f"shape[{i}] AS length_{i}"]
        offset = f"{flat_index} % length_{i}" if i else flat_index
        coord_exprs.insert(0, f"start_{i} + {offset} AS {axis}")
        flat_index = f"int({flat_index} div length_{i})"
    float_planes = {name for name, dtype in tiles.dtypes if dtype == "array<float>"}
    value_exprs = [
        (
            f"double(entry_{i}) AS {name}"
            if plane in float_planes
            else f"entry_{i} AS {name}"
        )
        for i, (name, plane) in enumerate(planes.items())
    ]
    exploded_df = _explode_planes(
        tiles.selectExpr("*", *box_exprs), list(planes.values())
    )
    return exploded_df.selectExpr(*labels, *coord_exprs, *value_exprs)


def _explode_planes(tiles: DataFrame, planes: list[str]) -> DataFrame:
    """Explode planes to one row per `position`, with their values as entry_0, entry_1 and so on.

    Planes are zipped rather than indexed, because a plan without code generation would copy an
    indexed plane into every row. Zipping in chunks limits the number of boxed values in memory.
    """
    if len(planes) == 1:
        return tiles.selectExpr("*", f"posexplode({planes[0]}) AS (position, entry_0)")
    chunk_starts = f"sequence(0, greatest(size({planes[0]}) - 1, 0), {ZIP_LENGTH})"
    chunks = ", ".join(f"slice({plane}, skipped + 1, {ZIP_LENGTH})" for plane in planes)
    fields = [f"zipped.`{i}` AS entry_{i}" for i in range(len(planes))]
    return (
        tiles.selectExpr("*", f"explode({chunk_starts}) AS skipped")
        .selectExpr("*", f"posexplode(arrays_zip({chunks})) AS (step, zipped)")
        .selectExpr("*", "skipped + step AS position", *fields)
    )


def pack_cells(
    cells: DataFrame,
    keys: Sequence[str],
    axes: Sequence[str],
    extent: Sequence[int],
    side: int,
    **planes: str,
) -> DataFrame:
    """Pack sparse cells into dense tiles, with one plane per `plane=column`.

    Empty tiles are omitted. Missing cells are null, or NO_DATA in an integer plane. Each batch
    of cells is first grouped by tile, so the shuffle moves arrays rather than a row per cell.
    """
    starts = [f"start_{axis}" for axis in axes]
    lengths = [
        f"least({side}, {n} - {start})" for start, n in zip(starts, extent, strict=True)
    ]
    position = ravel([pmod(axis, lit(side)) for axis in axes], [*map(expr, lengths)])
    indexed_df = cells.selectExpr(
        "*", *(f"{a} - pmod({a}, {side}) AS start_{a}" for a in axes)
    ).select(
        *keys,
        *starts,
        position.cast("int").alias("position"),
        *(col(source).alias(plane) for plane, source in planes.items()),
    )

    def scatter(batches):
        first = next(batches)
        dense_planes = [
            blank(prod(first.shape), getattr(first, plane).dtype) for plane in planes
        ]
        for batch in chain([first], batches):
            for target, plane in zip(dense_planes, planes, strict=True):
                target[batch.position] = getattr(batch, plane)
        yield dense_planes

    packed_df = pack_by_key(indexed_df, [*keys, *starts]).selectExpr(
        *keys,
        f"array({', '.join(map(str, extent))}) AS extent",
        f"array({', '.join(starts)}) AS origin",
        f"array({', '.join(lengths)}) AS shape",
        "position",
        *planes,
    )
    return map_groups(
        packed_df,
        [*keys, *GEOMETRY_COLUMNS],
        scatter,
        plane_ddl(packed_df, list(planes)),
    )


def assemble_images(
    tiles: DataFrame,
    keys: Sequence[str],
    planes: Sequence[str] = ("data",),
    labels: Sequence[str] = (),
) -> DataFrame:
    """Stitch tiles back into one row per image, for file formats that need the whole image."""

    def stitch(group):
        yield merge_tile_rows(group, planes)[len(keys) :]

    columns = [*labels, *GEOMETRY_COLUMNS, *planes]
    return map_groups(
        tiles.select(*keys, *columns), keys, stitch, plane_ddl(tiles, columns)
    )


def mean_tiles(
    images: DataFrame, keys: Sequence[str], grid: Grid, halo: int = 0
) -> DataFrame:
    """Compute the element-wise mean of each key's whole images, as tiles with a count `n_images`.

    Images are first summed map-side, so the shuffle carries one partial sum per task and key,
    split into tiles along the grid.
    """

    def compute_partial_sums(rows):
        sums, n_buffered = {}, 0
        for image in rows:
            key = image[: len(keys) + 1]
            if key not in sums:
                if n_buffered > COMBINE_VALUES or len(sums) >= COMBINE_GROUPS:
                    yield from split_sums(sums)
                    sums, n_buffered = {}, 0
                sums[key] = [0, image._replace(data=np.zeros(image.data.size))]
                n_buffered += image.data.size
            sums[key][0] += 1
            sums[key][1].data[:] += image.data
        yield from split_sums(sums)

    def split_sums(sums):
        for key, (count, total) in sums.items():
            for tile in pieces(total, grid, halo):
                yield *key, tile.origin, tile.shape, count, tile.data

    def merge(group):
        count, total = 0, 0.0
        for partial in group:
            count = count + partial.n_images
            total = total + partial.data
        yield count, total / count

    mean_ddl = "n_images int, data array<double>"
    input_df = images.select(*keys, *GEOMETRY_COLUMNS, "data")
    schema = output_schema(input_df, [*keys, *GEOMETRY_COLUMNS], mean_ddl)
    return map_groups(
        map_partitions(input_df, compute_partial_sums, schema),
        [*keys, *GEOMETRY_COLUMNS],
        merge,
        mean_ddl,
    )


def gather_tiles(
    images: DataFrame, keys: Sequence[str], order: str, grid: Grid
) -> DataFrame:
    """Rechunk a sequence of images into tiles that span the sequence, in one shuffle.

    Each element of `data` becomes its cell's series of values, and `members` lists the matching
    values of `order`. When flattened, the series form an extra, fastest-varying axis.
    """

    def stack(group):
        group = list(group)
        members = np.array([getattr(tile, order) for tile in group])
        yield members, np.stack([tile.data for tile in group], axis=-1)

    tiles = cut_tiles(images, grid).select(*keys, *GEOMETRY_COLUMNS, order, "data")
    dtypes = dict(tiles.dtypes)
    schema = f"members array<{dtypes[order]}>, data array<{dtypes['data']}>"
    return map_groups(tiles, [*keys, *GEOMETRY_COLUMNS], stack, schema, [order])


def to_series(
    gathered_tiles: DataFrame, keys: Sequence[str], axes: Sequence[str]
) -> DataFrame:
    """Explode gathered tiles to one row per cell, with its `series` and the matching `members`."""
    return to_cells(gathered_tiles, [*keys, "members"], axes, series="data")


def explode_series(series: DataFrame, order: str, value: str = "v") -> DataFrame:
    """Explode each series to one row per element."""
    inline_expr = f"inline(arrays_zip(members, series)) AS ({order}, {value})"
    return series.selectExpr("*", inline_expr).drop("members", "series")


def checksum(plane: ColumnLike) -> Column:
    """Return the sum of (position + 1) * value over an array's finite elements.

    Weighting by position also detects reordered values. An Arrow UDF is used because Spark
    interprets higher-order functions element by element, which is slower than a NumPy round trip.
    """

    def weighted_sums(arrays: pa.Array) -> pa.Array:
        values = arrays.flatten().to_numpy(zero_copy_only=False)
        lengths = arrays.value_lengths().fill_null(0).to_numpy()
        offsets = np.cumsum(lengths) - lengths
        terms = np.arange(1.0, len(values) + 1) - np.repeat(offsets, lengths)
        terms *= np.where(np.isfinite(values), values, 0)
        sums = np.zeros(len(arrays))
        sums[lengths > 0] = np.add.reduceat(terms, offsets[lengths > 0])
        return pa.array(sums, mask=arrays.is_null().to_numpy(zero_copy_only=False))

    return arrow_udf(weighted_sums, "double")(column(plane))


def get_label_columns(tiles: DataFrame) -> list[str]:
    """Return the columns that are passed through unchanged when the `data` plane is split."""
    return [name for name in tiles.columns if name not in ("origin", "shape", "data")]


def plane_ddl(tiles: DataFrame, planes: Sequence[str]) -> str:
    dtypes = dict(tiles.dtypes)
    return ", ".join(f"{plane} {dtypes[plane]}" for plane in planes)


# The helpers below run inside kernels, on individual rows.


def pieces(tile: tuple, grid: Grid, halo: int = 0) -> Iterator[tuple]:
    """Yield the non-empty subtiles of a tile row, as rows whose data are NumPy views."""
    if halo and tile.shape != tile.extent:
        raise ValueError("a halo can only be cut from a whole image")
    values = get_plane_array(tile)
    spans = [
        [
            (a, b - a, slice(max(a - base - halo, 0), b - base + halo))
            for a, b in pairwise(boundaries)
        ]
        for boundaries, base in zip(grid(tile), tile.origin, strict=True)
    ]
    for box in product(*spans):
        origin, shape, window = zip(*box, strict=True)
        if all(shape):
            yield tile._replace(origin=origin, shape=shape, data=values[window])


def merge_tile_rows(tiles: Iterator[tuple], planes: Sequence[str]) -> tuple:
    """Merge an image's tile rows into one whole-image row, filling gaps as in `blank`."""
    first = next(tiles)
    images = {
        plane: blank(first.extent, getattr(first, plane).dtype) for plane in planes
    }
    for tile in chain([first], tiles):
        for plane, image in images.items():
            image[box_slices(tile.origin, tile.shape)] = get_plane_array(tile, plane)
    return first._replace(origin=(0,) * len(first.extent), shape=first.extent, **images)


def iter_tile_boxes(extent: Sequence[int], side: int) -> Iterator[tuple[tuple, tuple]]:
    """Yield the origin and shape of each cube of an image, clipped at the far edges."""
    for origin in product(*(range(0, length, side) for length in extent)):
        yield origin, tuple(
            min(side, n - start) for start, n in zip(origin, extent, strict=True)
        )


def halo_pad_widths(tile: tuple, halo: int) -> list[tuple[int, int]]:
    """Return how far a tile's halo extends outside the image, as (before, after) per axis."""
    return [
        (max(halo - start, 0), max(start + length + halo - image_length, 0))
        for start, length, image_length in zip(
            tile.origin, tile.shape, tile.extent, strict=True
        )
    ]


def pad_tile(tile: tuple, halo: int, padding: str) -> np.ndarray:
    """Return the values of a tile that was cut with `halo`, padded beyond the image edges."""
    widths = halo_pad_widths(tile, halo)
    stored_shape = [
        n + 2 * halo - sum(width) for n, width in zip(tile.shape, widths, strict=True)
    ]
    return np.pad(tile.data.reshape(stored_shape), widths, **PADDING_MODES[padding])


def trim_halo(window: np.ndarray, halo: int) -> np.ndarray:
    return window[(slice(halo, -halo or None),) * window.ndim]


def get_plane_array(tile: tuple, plane: str = "data") -> np.ndarray:
    return getattr(tile, plane).reshape(tile.shape)


def box_slices(origin: Sequence[int], shape: Sequence[int]) -> tuple[slice, ...]:
    return tuple(
        slice(start, start + n) for start, n in zip(origin, shape, strict=True)
    )


def bounding_box(mask: np.ndarray) -> tuple[tuple[int, ...], tuple[int, ...]]:
    """Return the origin and shape of a mask's bounding box. At least one element must be true."""
    axes = range(mask.ndim)
    true_indices = [
        np.flatnonzero(mask.any(tuple(a for a in axes if a != axis))) for axis in axes
    ]
    return tuple(int(idx[0]) for idx in true_indices), tuple(
        int(idx[-1] - idx[0] + 1) for idx in true_indices
    )


def blank(shape, dtype) -> np.ndarray:
    """Create an empty plane: NaN for floats, NO_DATA for flags and false for a binary mask."""
    fill_value = {"f": np.nan, "b": False}.get(np.dtype(dtype).kind, NO_DATA)
    return np.full(shape, fill_value, dtype)


def encode_runs(mask: np.ndarray) -> np.ndarray:
    """Run-length encode a flattened mask as alternating start and end offsets of its true runs."""
    return np.flatnonzero(np.diff(mask.ravel(), prepend=False, append=False))


def is_in_runs(runs: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(runs, positions, "right") % 2 == 1
