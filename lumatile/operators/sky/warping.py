"""Resample exposures onto the pixel grids of sky patches.

Each exposure is warped in the task that read it, so only the region overlapping a patch is shuffled
to that patch. Warps are tiles of the patch, including its border, with image, variance and mask
planes. A pixel without data is null in the first two and NO_DATA in the mask.
"""

from collections import namedtuple
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import product
from math import floor, prod

import numpy as np
from pyspark.sql import DataFrame

from lumatile.functions.wcs import grid_to_pixel, pixel_to_grid
from lumatile.model import EXPOSURE, NO_DATA, NOT_GOOD_MASK, PATCH, YX, SkyMap
from lumatile.operators.arrow import GEOMETRY_COLUMNS, map_rows
from lumatile.operators.sky.exposures import (
    PLANE_SCHEMA,
    PLANE_COLUMNS,
    Planes,
    planes_of,
    exposures_to_tiles,
)
from lumatile.operators.tiles import BOX_SCHEMA, to_cells

# Maximum side length of a grid region resampled at once, regardless of how many patches it overlaps.
CANVAS_SIDE = 768
# Pixels per vectorized step, chosen to fit in the CPU cache.
BAND_PIXELS = 1 << 14
# Tile edges curve slightly when projected onto the grid, so each is sampled at this many points.
OUTLINE_SAMPLE_POINTS = 9

Warp = namedtuple("Warp", [*PATCH, *GEOMETRY_COLUMNS, *PLANE_COLUMNS])


def _triangle(distance: np.ndarray) -> np.ndarray:
    return 1 - np.abs(distance)


def _lanczos3(distance: np.ndarray) -> np.ndarray:
    return np.sinc(distance) * np.sinc(distance / 3)


# Kernel name -> (support radius in pixels, weight as a function of distance).
INTERPOLATION_KERNELS = {"bilinear": (1, _triangle), "lanczos": (3, _lanczos3)}


def warp(
    exposures: DataFrame,
    sky: SkyMap,
    kernel: str = "bilinear",
    labels: Sequence[str] = (),
    area_variance: bool = False,
) -> DataFrame:
    """Resample each exposure into tiles of the patches it overlaps, keeping its flux_mag0.

    Each patch pixel is mapped back into the exposure and interpolated there. It has data only if
    all taps with non-zero weight are good; its mask is the bitwise OR of their masks. The input
    may be whole exposures, or tiles that overlap by the kernel radius and have a `core` column.

    Interpolation lowers a pixel's variance but correlates it with its neighbours. With
    `area_variance`, the variance plane instead holds each pixel's contribution to the variance of a sum.
    """
    tiles = exposures_to_tiles(exposures)
    labels = [*EXPOSURE, "flux_mag0", *labels]
    core_expr = (
        "core" if "core" in tiles.columns else "array(0, 0, height, width) AS core"
    )
    input_tiles = tiles.selectExpr(
        *labels, "wcs", *GEOMETRY_COLUMNS, core_expr, *PLANE_COLUMNS
    )
    output_schema = f"px int, py int, extent array<int>, {BOX_SCHEMA}, {PLANE_SCHEMA}"
    resample = partial(warp_tile, sky=sky, kernel=kernel, area_variance=area_variance)
    return map_rows(input_tiles, resample, output_schema, labels)


def warp_tile(
    tile: tuple, sky: SkyMap, kernel: str, area_variance: bool = False
) -> Iterator[Warp]:
    """Yield the warps of one exposure tile for each patch it overlaps. Runs on the executors."""
    extent = (sky.outer_size, sky.outer_size)
    source = planes_of(tile).usable(NOT_GOOD_MASK)
    py_range, px_range = _assigned_patches(tile, sky)
    for rows, columns in _iter_output_regions(tile, py_range, px_range, sky):
        canvas = _resample(source, tile, rows, columns, sky, kernel, area_variance)
        for overlaps in product(
            _iter_patch_overlaps(rows, py_range, sky),
            _iter_patch_overlaps(columns, px_range, sky),
        ):
            (py, px), origin, canvas_offset, shape = zip(*overlaps, strict=True)
            planes = canvas.box(canvas_offset, shape)
            if not np.isnan(planes.image).all():
                # Copy, because views would keep whole canvases in memory while the batch fills.
                yield Warp(
                    px, py, extent, origin, shape, *(plane.copy() for plane in planes)
                )


def patches_to_cells(
    tiles: DataFrame, labels: list[str], **extra_planes: str
) -> DataFrame:
    """Explode warps or mosaics into one row per non-null pixel, with x, y, v, variance and mask."""
    cells = to_cells(
        tiles, labels, YX, v="image", variance="variance", mask="mask", **extra_planes
    )
    return cells.where("v IS NOT NULL")


def _grid_bounds(
    box: Sequence[int], n_points: int, wcs: dict, sky: SkyMap
) -> list[tuple[int, int]]:
    """Return the (min, max) grid row and column of a sensor box, sampled at `n_points` per axis."""
    top, left, bottom, right = box
    fractions = np.arange(n_points) / (n_points - 1)
    x = left + (right - left) * fractions
    y = top + (bottom - top) * fractions[:, None]
    with np.errstate(all="ignore"):
        grid_x, grid_y = np.nan_to_num(pixel_to_grid(x, y, wcs, sky, np), nan=-1)
    return [(floor(coords.min()), floor(coords.max())) for coords in (grid_y, grid_x)]


def _assigned_patches(tile: tuple, sky: SkyMap) -> list[range]:
    """Return the py and px ranges that `patches.assign_patches` gives for the tile's exposure."""
    corners = 0, 0, tile.extent[0] - 1, tile.extent[1] - 1
    return [
        range(
            max(low // sky.patch_size, 0),
            min(high // sky.patch_size + 1, sky.patches_per_side),
        )
        for low, high in _grid_bounds(corners, 2, tile.wcs, sky)
    ]


def _iter_output_regions(
    tile: tuple, py_range: range, px_range: range, sky: SkyMap
) -> Iterator[tuple]:
    """Iterate over grid row and column ranges that cover a tile's core, clipped to the patches."""
    spans = []
    bounds = _grid_bounds(tile.core, OUTLINE_SAMPLE_POINTS, tile.wcs, sky)
    for (low, high), patches in zip(bounds, (py_range, px_range), strict=True):
        start = max(low - 1, patches.start * sky.patch_size - sky.border)
        stop = min(high + 2, patches.stop * sky.patch_size + sky.border)
        full_span = range(start, stop)
        spans.append(
            [
                full_span[i : i + CANVAS_SIDE]
                for i in range(0, len(full_span), CANVAS_SIDE)
            ]
        )
    return product(*spans)


def _iter_patch_overlaps(
    span: range, patches: range, sky: SkyMap
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (patch, offset in patch, offset in span, length) for each overlap along one axis."""
    first_patch = max((span[0] - sky.border) // sky.patch_size, patches.start)
    for patch in range(
        first_patch, min((span[-1] + sky.border) // sky.patch_size + 1, patches.stop)
    ):
        patch_start = patch * sky.patch_size - sky.border
        start = max(patch_start, span.start)
        stop = min(patch_start + sky.outer_size, span.stop)
        yield patch, start - patch_start, start - span.start, stop - start


def _resample(
    source: Planes,
    tile: tuple,
    rows: range,
    columns: range,
    sky: SkyMap,
    kernel: str,
    area: bool,
) -> Planes:
    """Interpolate the grid pixels that map into a tile's core, leaving the rest blank."""
    top, left, bottom, right = tile.core
    canvas = Planes.blank((len(rows), len(columns)))
    grid_x = np.arange(columns.start, columns.stop)
    grid_y = np.arange(rows.start, rows.stop)
    wcs = tile.wcs
    grid_pixel_area = (sky.pixel_arcsec / 3600) ** 2
    # The noise of a sensor pixel is shared by all the grid pixels that it covers.
    area_ratio = max(
        abs(wcs["cd1_1"] * wcs["cd2_2"] - wcs["cd1_2"] * wcs["cd2_1"])
        / grid_pixel_area,
        1,
    )
    rows_per_band = max(BAND_PIXELS // len(columns), 1)
    for band_start in range(0, len(rows), rows_per_band):
        band = slice(band_start, band_start + rows_per_band)
        with np.errstate(all="ignore"):
            x, y = grid_to_pixel(grid_x, grid_y[band, None], tile.wcs, sky, np)
        in_bounds = (x >= left) & (x < right) & (y >= top) & (y < bottom)
        x, y = x - tile.origin[1], y - tile.origin[0]
        in_bounds &= _taps_in_bounds(x, tile.shape[1], kernel) & _taps_in_bounds(
            y, tile.shape[0], kernel
        )
        image, variance, mask, sum_sq_weights = _interpolate(
            source, x[in_bounds], y[in_bounds], kernel
        )
        results = (
            image,
            variance * (area_ratio / sum_sq_weights) if area else variance,
            mask,
        )
        for plane, values in zip(canvas, results, strict=True):
            plane[band][in_bounds] = values
    canvas.mask[np.isnan(canvas.image)] = NO_DATA
    return canvas


def _taps_in_bounds(position: np.ndarray, length: int, kernel: str) -> np.ndarray:
    margin = (INTERPOLATION_KERNELS[kernel][0] - 1) * (position != np.floor(position))
    return (position >= margin) & (position <= length - 1 - margin)


def _compute_taps(
    position: np.ndarray, kernel: str
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the index and weight of each tap along one axis.

    At an integer position only one pixel has non-zero weight. The other taps then point at that
    pixel too, which excludes its neighbours without a special case downstream.
    """
    radius, weight_fn = INTERPOLATION_KERNELS[kernel]
    base = np.floor(position)
    offsets = np.arange(1 - radius, radius + 1)[:, None]
    is_active = (position != base) | (offsets == 0)
    indices = base + offsets * is_active
    weights = weight_fn(position - indices) * is_active
    return list(
        zip(indices.astype(np.intp), weights / weights.sum(axis=0), strict=True)
    )


def _interpolate(source: Planes, x: np.ndarray, y: np.ndarray, kernel: str) -> tuple:
    """Return the interpolated value, variance and mask at (x, y), and the sum of squared weights.

    Bad pixels are NaN in the source and propagate to every result that samples them.
    """
    image, variance, mask = source
    out_image = np.zeros(len(x))
    out_variance = np.zeros(len(x))
    out_mask = np.zeros(len(x), mask.dtype)
    taps = _compute_taps(y, kernel), _compute_taps(x, kernel)
    for (rows, row_weights), (columns, column_weights) in product(*taps):
        flat_indices = rows * image.shape[1] + columns
        weights = row_weights * column_weights
        out_image += weights * image.take(flat_indices)
        out_variance += weights * weights * variance.take(flat_indices)
        out_mask |= mask.take(flat_indices)
    return (
        out_image,
        out_variance,
        out_mask,
        prod(sum(w * w for _, w in axis_taps) for axis_taps in taps),
    )
