"""Sky background estimation and subtraction.

The background is the median of the clean pixels in coarse square bins, interpolated bilinearly
between bin centres. Each exposure is one row, so no shuffle is needed.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from lumatile.model import NOT_CLEAN_MASK
from lumatile.operators.arrow import map_rows
from lumatile.operators.sky.exposures import PixelSource
from lumatile.operators.tiles import (
    BOX_SCHEMA,
    SQUARE_SIDE,
    box_slices,
    iter_tile_boxes,
)

BIN_SIZE = 16
FIRST_TILE_PREDICATE = "core IS NULL OR core[0] = 0 AND core[1] = 0"


class ExposureAnalyzer(NamedTuple):
    """A hook for additional analysis of an exposure while it is in memory.

    `run` takes the background-subtracted clean values and their variances, and returns a value for
    each column in `returns`. The last value may be large, so it is stored on the first tile only.
    """

    returns: tuple[str, ...]
    run: Callable[[np.ndarray, np.ndarray], tuple]


class BackgroundSubtractor(NamedTuple):
    """The kernel of `subtract_background` and its configuration."""

    bin_size: int
    source: PixelSource
    overlap: int
    side: int
    keep_background: bool
    inspection: ExposureAnalyzer

    def returns(self, variance_type: str = "array<double>") -> str:
        tile_schema = f"""reason string, sky_level double, n_clean bigint, residual_rms double,
                   extent array<int>, {BOX_SCHEMA}, core array<int>, image array<double>,
                   variance {variance_type}, mask array<int>, background array<double>"""
        return ", ".join([tile_schema, *self.inspection.returns])

    def tiles(self, exposure: tuple) -> Iterator[tuple]:
        bin_size, source, overlap, side, keep_background, analyzer = self
        reason = getattr(exposure, "reason", None)
        if reason is None:
            raw = source.read(exposure)
            values, variance, _ = raw.usable(NOT_CLEAN_MASK)
            is_clean = ~np.isnan(values)
            reason = None if is_clean.any() else "no_clean_pixels"
        if reason is not None:
            yield reason, *[None] * (11 + len(analyzer.returns))
            return
        background = estimate_background(values, bin_size)
        planes = raw._replace(
            image=np.where(np.isfinite(raw.image), raw.image - background, np.nan)
        )
        summary = (
            background.mean(),
            int(is_clean.sum()),
            np.sqrt(np.mean(planes.image[is_clean] ** 2)),
        )
        analysis = analyzer.run(values - background, variance)
        for (top, left), (height, width) in iter_tile_boxes(background.shape, side):
            core = top, left, top + height, left + width
            top_overlap = min(top, overlap)
            left_overlap = min(left, overlap)
            origin = top - top_overlap, left - left_overlap
            tile = planes.box(
                origin, (top_overlap + height + overlap, left_overlap + width + overlap)
            )
            tile_background = (
                background[box_slices(origin, tile.image.shape)]
                if keep_background
                else None
            )
            yield None, *summary, background.shape, origin, tile.image.shape, core, *tile, tile_background, *analysis
            analysis = analysis and (*analysis[:-1], None)


def subtract_background(
    exposures: DataFrame,
    bin_size: int = BIN_SIZE,
    source: PixelSource = PixelSource(),
    overlap: int = 0,
    side: int = SQUARE_SIDE,
    keep_background: bool = False,
    inspection: ExposureAnalyzer = ExposureAnalyzer((), lambda values, variance: ()),
) -> DataFrame:
    """Return background-subtracted tiles with `sky_level`, `n_clean` and `residual_rms`.

    Each tile extends `overlap` pixels beyond its `core` region (top, left, bottom, right). An
    exposure with no clean pixels, or with a `reason` already set, produces a single row with a
    `reason` and null planes. FIRST_TILE_PREDICATE selects one row per exposure.
    """
    subtractor = BackgroundSubtractor(
        bin_size, source, overlap, side, keep_background, inspection
    )
    variance_type = dict(exposures.dtypes).get("variance", "array<double>")
    passthrough_columns = [
        name for name in exposures.columns if name not in (*source.columns, "reason")
    ]
    subtracted = map_rows(
        exposures,
        subtractor.tiles,
        subtractor.returns(variance_type),
        passthrough_columns,
    )
    return subtracted if keep_background else subtracted.drop("background")


def estimate_background(values: np.ndarray, bin_size: int) -> np.ndarray:
    """Estimate the background of a 2-D image whose non-clean pixels are NaN. Runs in a kernel."""
    n_rows, n_cols = (-(-length // bin_size) for length in values.shape)
    padded = np.pad(
        values, [(0, -n % bin_size) for n in values.shape], constant_values=np.nan
    )
    bins = (
        padded.reshape(n_rows, bin_size, n_cols, bin_size)
        .swapaxes(1, 2)
        .reshape(n_rows, n_cols, -1)
    )
    counts = np.count_nonzero(~np.isnan(bins), axis=2, keepdims=True)
    median_indices = np.concatenate([(counts - 1) // 2, counts // 2], axis=2)
    levels = np.take_along_axis(np.sort(bins), median_indices, axis=2).mean(axis=2)
    if not counts.all():
        levels[counts[..., 0] == 0] = np.nanmedian(values)

    for axis in (1, 0):
        last_bin = levels.shape[axis] - 1
        position = np.clip(
            (np.arange(values.shape[axis]) - (bin_size - 1) / 2) / bin_size, 0, last_bin
        )
        lower_bin = position.astype(int)
        fraction = np.expand_dims(position - lower_bin, 1 - axis)
        low = levels.take(lower_bin, axis)
        high = levels.take(np.minimum(lower_bin + 1, last_bin), axis)
        levels = low + (high - low) * fraction
    return levels
