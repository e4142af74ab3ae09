"""Non-local means denoising with a Rician correction (Coupé 2008, Wiest-Daesslé 2008).

Each voxel is replaced by the mean of its neighbours, weighted by the similarity of their
surrounding patches. This is by far the most expensive step of the MRI pipeline, so tiles are
distributed evenly across the cluster regardless of subject.
"""

from dataclasses import dataclass
from itertools import cycle, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    ceil,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    when,
)

from lumatile.model import SUBJECT_KEYS
from lumatile.operators.arrow import map_rows
from lumatile.operators.staging import broadcast_if_small, salted_join, stage
from lumatile.operators.stencils import noise_level
from lumatile.operators.tiles import (
    BOX_SCHEMA,
    CUBE_SIDE,
    bounding_box,
    box_slices,
    iter_tile_boxes,
    get_label_columns,
    pad_tile,
    plane_ddl,
    get_plane_array,
)

# Number of a scan's volumes that share one replica of a mask tile in the salted join.
VOLUMES_PER_MASK_COPY = 6


@dataclass(frozen=True)
class NonLocalMeans:
    """Non-local means parameters: patches of `patch_radius` are compared within `search_radius`.

    The bias subtracted from the squared signal is 2 * sigma ** bias_power; the published
    correction uses a power of 2.
    """

    patch_radius: int = 1
    search_radius: int = 4
    bias_power: int = 2

    @property
    def halo(self) -> int:
        return self.patch_radius + self.search_radius


def denoise(
    volumes: DataFrame,
    masks: DataFrame,
    method: NonLocalMeans = NonLocalMeans(),
    *,
    brain_only: bool = False,
    depths: DataFrame | None = None,
) -> DataFrame:
    """Denoise whole volumes into tiles aligned with their masks. Volumes with no mask are dropped.

    Voxels outside the mask are 0. With `brain_only` they are null, and tiles entirely outside the
    mask are omitted. Such tiles are never extracted or shuffled, because each volume is first
    joined to the list of its tiles that contain brain voxels. The noise level is estimated per
    volume before tiling, which avoids artifacts at tile boundaries.

    `masks` is read more than once, so it should be stored or checkpointed. Pass `depths`, with one
    row of subject_id and depth per scan, to avoid counting the volumes.
    """
    halo = method.halo

    def extract_tiles(volume):
        values = get_plane_array(volume)
        sigma = noise_level(values)
        for origin, shape in volume.occupied.reshape(-1, 2, values.ndim):
            start = np.maximum(origin - halo, 0)
            yield sigma, origin, shape, values[
                box_slices(start, origin + shape + halo - start)
            ]

    def denoise_tile(tile):
        mask = get_plane_array(tile, "inside")
        result = np.full(tile.shape, np.nan if brain_only else 0.0)
        result[mask] = _denoise_masked_tile(
            pad_tile(tile, halo, "mirror"), mask, tile.sigma, method
        )
        yield (result,)

    masks = masks.selectExpr(*SUBJECT_KEYS, "origin", "shape", "data AS inside")
    has_brain = array_contains("inside", True)
    labels = get_label_columns(volumes)
    if depths is None:
        depths = volumes.groupBy(*SUBJECT_KEYS).agg(count("*").alias("depth"))
    salt_counts = depths.select(
        *SUBJECT_KEYS, ceil(col("depth") / VOLUMES_PER_MASK_COPY).alias("ways")
    )
    brain_boxes = flatten(collect_list(when(has_brain, concat("origin", "shape"))))
    by_scan = masks.groupBy(*SUBJECT_KEYS).agg(
        brain_boxes.alias("occupied"), count("*").alias("n_tiles")
    )
    staged = stage(
        by_scan.join(salt_counts, SUBJECT_KEYS),
        longest=expr("coalesce(max(size(occupied)), 0)"),
        n_tiles=expr("coalesce(sum(n_tiles), 0)"),
    )
    tile_plans = broadcast_if_small(
        staged.table.drop("n_tiles"), staged.rows, staged.metrics["longest"]
    )

    returns = f"sigma double, {BOX_SCHEMA}, {plane_ddl(volumes, ['data'])}"
    tiles = map_rows(
        volumes.join(tile_plans, SUBJECT_KEYS),
        extract_tiles,
        returns,
        [*labels, "ways"],
    )
    brain_masks = (
        masks.where(has_brain)
        .drop("shape")
        .join(tile_plans.drop("occupied"), SUBJECT_KEYS)
    )
    masked_tiles = salted_join(tiles, brain_masks, [*SUBJECT_KEYS, "origin"], "vol")
    denoised = map_rows(
        masked_tiles, denoise_tile, "data array<double>", [*labels, "origin", "shape"]
    )
    if brain_only:
        return denoised
    empty_tiles = masks.where(~has_brain).drop("inside")
    empty_tiles = broadcast_if_small(
        empty_tiles, staged.metrics["n_tiles"], max_entries=3
    )
    zeros = expr(
        "array_repeat(0D, aggregate(shape, 1, (cells, n) -> cells * n)) AS data"
    )
    return denoised.unionByName(
        volumes.select(*labels).join(empty_tiles, SUBJECT_KEYS).select("*", zeros)
    )


def denoise_masked_volume(
    values: np.ndarray, mask: np.ndarray, method: NonLocalMeans
) -> np.ndarray:
    """Denoise an in-memory volume tile by tile, with NaN outside the mask. For use in kernels."""
    sigma = noise_level(values)
    padded = np.pad(values, method.halo, "reflect")
    result = np.full(values.shape, np.nan)
    for origin, shape in iter_tile_boxes(values.shape, CUBE_SIDE):
        if (tile_mask := mask[tile_slices := box_slices(origin, shape)]).any():
            window = padded[box_slices(origin, np.add(shape, 2 * method.halo))]
            result[tile_slices][tile_mask] = _denoise_masked_tile(
                window, tile_mask, sigma, method
            )
    return result


def _denoise_masked_tile(
    window: np.ndarray, mask: np.ndarray, sigma: float, method: NonLocalMeans
) -> np.ndarray:
    """Denoise the `mask` voxels of a tile with a full halo, processing only their bounding box."""
    origin, shape = bounding_box(mask)
    window = window[box_slices(origin, np.add(shape, 2 * method.halo))]
    padded_mask = np.pad(mask[box_slices(origin, shape)], method.halo)
    return _denoise_voxels(window.astype(float), padded_mask, sigma, method)


def _denoise_voxels(
    window: np.ndarray, mask: np.ndarray, sigma: float, method: NonLocalMeans
) -> np.ndarray:
    """Return the denoised values of the `mask` voxels, which must have a full halo in `window`.

    The window is flattened, so a spatial shift becomes an offset of a contiguous slice. Weights
    between patches are symmetric, so only half of the shifts are evaluated.
    """
    if sigma == 0:
        return window[mask]
    width = 2 * method.patch_radius + 1
    strides = [int(np.prod(window.shape[axis + 1 :])) for axis in range(window.ndim)]
    margin = method.patch_radius * sum(strides)
    steps = range(-method.search_radius, method.search_radius + 1)
    shifts = np.array(list(product(steps, repeat=window.ndim))) @ strides

    squares = window.ravel() ** 2
    scaled = window.ravel() / (sigma * np.sqrt(np.sqrt(2) * width**window.ndim))
    mask, indices = mask.ravel(), np.flatnonzero(mask)
    start, end = int(indices[0]), int(indices[-1]) + 1
    low = start - margin
    high = end + margin
    relative_indices = indices - start
    weighted_sum = squares[indices]
    total_weight = np.ones(len(indices))
    buffers = cycle(np.empty((2, window.size)))

    for shift in shifts[shifts > 0].tolist():
        lagging = scaled[low - shift : high]
        leading = scaled[low : high + shift]
        distances = np.subtract(lagging, leading, out=next(buffers)[: len(leading)])
        distances *= distances
        for stride in strides if width > 1 else ():
            distances = _moving_sum(distances, width, stride, next(buffers))
        pair_mask = mask[start - shift : end] | mask[start : end + shift]
        similarity = np.exp(
            np.negative(distances, out=distances), out=distances, where=pair_mask
        )
        for pair_weights, offset in ((similarity, -shift), (similarity[shift:], shift)):
            weights = pair_weights.take(relative_indices, mode="clip")
            total_weight += weights
            weights *= squares[start + offset :].take(relative_indices, mode="clip")
            weighted_sum += weights

    return np.sqrt(
        np.maximum(weighted_sum / total_weight - 2 * sigma**method.bias_power, 0)
    )


def _moving_sum(
    values: np.ndarray, width: int, stride: int, buffer: np.ndarray
) -> np.ndarray:
    length = len(values) - (width - 1) * stride
    total = np.add(
        values[:length], values[stride : stride + length], out=buffer[:length]
    )
    for i in range(2, width):
        total += values[i * stride : i * stride + length]
    return total
