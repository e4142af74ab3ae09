"""Neighbourhood (stencil) filters.

As a relational plan, a stencil multiplies the rows by its number of taps and shuffles them all.
Instead, each image is split into tiles that overlap by the stencil radius, so no shuffle is
needed and the result does not depend on the tile boundaries.
"""

from collections.abc import Callable, Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from lumatile.operators.arrow import map_rows
from lumatile.operators.tiles import (
    BOX_SCHEMA,
    CUBE_SIDE,
    SQUARE_SIDE,
    box_slices,
    cube_grid,
    get_label_columns,
    halo_pad_widths,
    pad_tile,
    pieces,
    get_plane_array,
    trim_halo,
)

MEDIAN_BLOCK, MEDIAN_BANDS = 15, 64


def map_tiles(
    images: DataFrame,
    fn: Callable[[np.ndarray], np.ndarray],
    side: int,
    halo: int = 0,
    padding: str = "missing",
    element_type: str = "double",
) -> DataFrame:
    """Apply a neighbourhood function to overlapping tiles of whole images.

    `fn` receives a tile extended by `halo` on every side, with floats cast to double, and returns
    the values of its core. `padding` fills the halo outside the image; see `tiles.PADDING_MODES`.
    """

    def apply_to_tiles(image):
        for tile in pieces(image, cube_grid(side), halo):
            window = pad_tile(tile, halo, padding)
            core = np.asarray(
                fn(window.astype(float) if window.dtype.kind == "f" else window)
            )
            if core.shape != tile.shape:
                raise ValueError(
                    f"the tile function returned {core.shape}, not {tile.shape}"
                )
            yield tile.origin, tile.shape, core

    return map_rows(
        images,
        apply_to_tiles,
        f"{BOX_SCHEMA}, data array<{element_type}>",
        get_label_columns(images),
    )


def convolve(images: DataFrame, kernel: Sequence, side: int | None = None) -> DataFrame:
    """Compute weighted neighbour sums with a centred, odd-sized kernel, preserving the image size.

    Missing and infinite values, and positions outside the image, are treated as 0.
    """
    weights = np.asarray(kernel, float)
    if any(length % 2 == 0 for length in weights.shape):
        raise ValueError("a kernel needs an odd length on every axis")
    halo = max(weights.shape) // 2
    weights = np.pad(weights, [(halo - length // 2,) * 2 for length in weights.shape])

    def weighted_sum(window):
        window = np.where(np.isfinite(window), window, 0.0)
        total = np.zeros([length - 2 * halo for length in window.shape])
        for offset in zip(*np.nonzero(weights), strict=True):
            total += weights[offset] * window[box_slices(offset, total.shape)]
        return total

    side = side or (SQUARE_SIDE if weights.ndim <= 2 else CUBE_SIDE)
    return map_tiles(images, weighted_sum, side, halo, "zero")


def box_sum(images: DataFrame, radius: int = 1, side: int = CUBE_SIDE) -> DataFrame:
    """Sum the cube around every cell, treating positions outside the image as 0."""
    taps = np.ones(2 * radius + 1)
    return map_tiles(
        images, lambda window: separable_sum(window, taps), side, radius, "zero"
    )


def dilate(masks: DataFrame, steps: int = 1, side: int = CUBE_SIDE) -> DataFrame:
    """Dilate whole boolean images with face connectivity; the `added` plane marks the new cells."""

    def dilate_mask(mask):
        for tile in pieces(mask, cube_grid(side), steps):
            window = pad_tile(tile, steps, "zero")
            dilated = grey_dilation(window, steps)
            yield tile.origin, tile.shape, dilated, dilated & ~trim_halo(window, steps)

    schema = f"{BOX_SCHEMA}, data array<boolean>, added array<boolean>"
    return map_rows(masks, dilate_mask, schema, get_label_columns(masks))


def estimate_noise(volumes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the noise level `sigma` of each whole volume; see `noise_level`."""
    input_df = volumes.select(*keys, "shape", "data")
    return map_rows(
        input_df,
        lambda row: [(noise_level(get_plane_array(row)),)],
        "sigma double",
        keys,
    )


def median_filter(
    tiles: DataFrame, radius: int, passes: int, keep_halo: int = 0
) -> DataFrame:
    """Repeatedly median-filter tiles that were cut with a halo of radius * passes + keep_halo.

    Each pass uses a cubic window and pads its own input symmetrically at the image edges. The
    result keeps a halo of `keep_halo`.
    """

    def filter_tile(tile):
        for remaining in reversed(range(passes)):
            halo = radius * remaining + keep_halo
            window = pad_tile(tile, halo + radius, "symmetric")
            in_image = tuple(
                slice(before, -after or None)
                for before, after in halo_pad_widths(tile, halo)
            )
            tile = tile._replace(data=_cube_medians(window[in_image], radius))
        yield (tile.data,)

    labels = [name for name in tiles.columns if name != "data"]
    return map_rows(tiles, filter_tile, "data array<double>", labels)


def _cube_medians(window: np.ndarray, radius: int) -> np.ndarray:
    """Compute the median of every full cube in a window, one cache-sized block at a time."""
    medians = np.empty([length - 2 * radius for length in window.shape])
    for origin in product(
        *(range(0, length, MEDIAN_BLOCK) for length in medians.shape)
    ):
        block = window[box_slices(origin, [MEDIAN_BLOCK + 2 * radius] * window.ndim)]
        medians[box_slices(origin, [MEDIAN_BLOCK] * window.ndim)] = _block_medians(
            block, radius
        )
    return medians


def _block_medians(block: np.ndarray, radius: int) -> np.ndarray:
    """Compute exact medians without sorting each cube.

    The block is sorted once and divided into bands of consecutive ranks. Box sums count, for
    all cubes at once, the values below each band, which identifies the band containing each
    cube's median. The median is then found by scanning that band's members inside the cube.
    """
    width = 2 * radius + 1
    order = np.argsort(block, axis=None)
    band_size = -(-block.size // MEDIAN_BANDS)
    median_rank = width**block.ndim // 2
    bands = np.empty(block.shape, np.uint8)
    bands.flat[order] = np.arange(block.size) // band_size
    is_below = bands[..., None] < np.arange(MEDIAN_BANDS, dtype=np.uint8)
    count_dtype = np.min_scalar_type(width**block.ndim)
    n_below = separable_sum(
        is_below.astype(count_dtype), np.ones(width, count_dtype), block.ndim
    )
    median_band = np.count_nonzero(n_below <= median_rank, axis=-1) - 1

    members = np.pad(order, (0, -block.size % band_size), "edge").reshape(-1, band_size)
    member_coords = np.unravel_index(members, block.shape)
    in_cube = True
    for coord, corner in zip(
        member_coords,
        np.indices(median_band.shape, np.uint16, sparse=True),
        strict=True,
    ):
        # Unsigned differences wrap around, so one comparison checks both bounds of the cube.
        in_cube = in_cube & (
            coord.astype(np.uint16)[median_band] - corner[..., None] < width
        )
    rank_in_band = median_rank - np.take_along_axis(
        n_below, median_band[..., None], axis=-1
    )
    median_index = np.argmax(
        np.cumsum(in_cube, axis=-1, dtype=np.int32) > rank_in_band, axis=-1
    )
    return block.ravel()[members[median_band, median_index]]


def noise_level(volume: np.ndarray) -> float:
    """Return the RMS difference between each voxel and the mean of its face neighbours.

    The factor n / (n + 1) makes this unbiased for white noise (Coupé et al. 2008).
    Neighbours outside the volume are treated as 0.
    """
    neighbours = _face_neighbours(np.pad(volume.astype(float), 1))
    n = len(neighbours)
    residuals = volume - sum(neighbours) / n
    return float(np.sqrt(n / (n + 1) * np.mean(residuals**2)))


def grey_dilation(window: np.ndarray, steps: int) -> np.ndarray:
    """Return the maximum within Manhattan distance `steps`, consuming one halo layer per step."""
    for _ in range(steps):
        window = np.max([trim_halo(window, 1), *_face_neighbours(window)], axis=0)
    return window


def _face_neighbours(window: np.ndarray) -> list[np.ndarray]:
    core = [slice(1, -1)] * window.ndim
    return [
        window[(*core[:axis], shift, *core[axis + 1 :])]
        for axis in range(window.ndim)
        for shift in (slice(None, -2), slice(2, None))
    ]


def separable_sum(
    window: np.ndarray, taps: np.ndarray, rank: int | None = None
) -> np.ndarray:
    """Filter all axes of a window, or the first `rank`, with symmetric taps, consuming the halo."""
    radius = len(taps) // 2
    for axis in range(rank or window.ndim):
        length, leading_slices = window.shape[axis] - 2 * radius, (slice(None),) * axis
        shifted = [
            window[(*leading_slices, slice(i, i + length))] for i in range(len(taps))
        ]
        window = taps[radius] * shifted[radius]
        for i in range(radius):
            pair_sum = shifted[i] + shifted[-1 - i]
            window += pair_sum if taps[i] == 1 else taps[i] * pair_sum
    return window


def gaussian_taps(variance: float, radius: int) -> np.ndarray:
    """Return a sampled 1-D Gaussian kernel with a peak of 1."""
    return np.exp(-(np.arange(-radius, radius + 1.0) ** 2) / (2 * variance))
