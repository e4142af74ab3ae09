"""Cosmic ray detection and repair using Laplacian edge detection (van Dokkum 2001).

Light is blurred by the optics, but the charge deposited by a particle is not. A hit therefore has a
Laplacian that is large relative to both the noise and the local fine structure, whereas a star's
core has strong fine structure of its own. Each exposure is one row, so no shuffle is needed.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from lumatile.model import COSMIC_RAY, EXPOSURE, NOT_GOOD_MASK, SAT
from lumatile.operators.arrow import map_rows
from lumatile.operators.sky.background import BIN_SIZE, estimate_background
from lumatile.operators.sky.exposures import planes_of
from lumatile.operators.stencils import gaussian_taps
from lumatile.operators.tiles import plane_ddl

# Hits are interpolated with Gaussian weights over a square window of this radius.
FILL_RADIUS = 2
FILL_TAPS = gaussian_taps(0.5, FILL_RADIUS)
# Fine structure is the 3 x 3 median-filtered image minus its own 7 x 7 median.
FINE_STRUCTURE_RADIUS = 4
# Blurred light is at most SHARPEST_LIGHT * (mean of the 4 adjacent pixels) + LIGHT_NOISE * noise.
SHARPEST_LIGHT, LIGHT_NOISE = 2.0, 3.0
WINDOW_BATCH_SIZE = 1 << 12
HITS_SCHEMA = "hits array<struct<x int, y int, v double, repaired_v double>>"


@dataclass(frozen=True)
class HitFinder:
    """Detect pixels whose Laplacian exceeds `significance` * noise and `contrast` * fine structure.

    One pass finds single-pixel hits and the ends and corners of larger ones. Additional `passes`
    rerun on the repaired image, progressively removing tracks and blobs.
    """

    significance: float = 5.0
    contrast: float = 5.0
    passes: int = 1

    def find(
        self, values: np.ndarray, noise: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows and columns of hits in a sky-subtracted image, skipping NaN noise."""
        y, x = np.nonzero(values > LIGHT_NOISE * noise)
        padded = np.pad(values, FINE_STRUCTURE_RADIUS, constant_values=np.nan)
        windows = sliding_window_view(padded, (2 * FINE_STRUCTURE_RADIUS + 1,) * 2)
        offsets = FINE_STRUCTURE_RADIUS + np.array([[-1, 0, 1, 0], [0, -1, 0, 1]])
        v = values[y, x]
        neighbours = windows[y, x, offsets[0, :, None], offsets[1, :, None]]
        neighbour_mean = np.nansum(neighbours, axis=0) / np.maximum(
            (~np.isnan(neighbours)).sum(axis=0), 1
        )

        # Equivalent to the Laplacian of the 2x upsampled image, with negative values clipped to 0.
        neighbours = np.where(np.isnan(neighbours), neighbour_mean, neighbours)
        laplacian = np.maximum(
            2 * v - neighbours - np.roll(neighbours, 1, axis=0), 0
        ).mean(axis=0)
        is_sharp = v > LIGHT_NOISE * noise[y, x] + SHARPEST_LIGHT * np.maximum(
            neighbour_mean, 0
        )
        is_sharp &= laplacian > 2 * self.significance * noise[y, x]
        y = y[is_sharp]
        x = x[is_sharp]
        laplacian = laplacian[is_sharp]

        is_hit = laplacian > self.contrast * _reduce_windows(
            _fine_structure, windows, y, x
        )
        return y[is_hit], x[is_hit]


def repair_cosmic_rays(
    exposures: DataFrame, detector: HitFinder = HitFinder(), bin_size: int = BIN_SIZE
) -> DataFrame:
    """Return full exposures with hits interpolated, flagged COSMIC_RAY and listed in `hits`.

    Only clean pixels can be hits, and all other pixels are unchanged. The image keeps its sky
    background, so the result is a drop-in replacement for the input; `v` and `repaired_v` in `hits`
    are sky-subtracted. A hit becomes null if its only good neighbours are other hits.
    """

    def repair_exposure(exposure):
        raw = planes_of(exposure)
        values, variance, _ = raw.usable(NOT_GOOD_MASK)
        noise = np.where(raw.mask & SAT, np.nan, np.sqrt(variance))
        if np.isnan(noise).all():
            yield raw.image, raw.mask, []
            return
        background = estimate_background(
            np.where(np.isnan(noise), np.nan, values), bin_size
        )
        values -= background
        repaired, is_hit = values, np.zeros(values.shape, bool)
        for _ in range(detector.passes):
            if not len((new_hits := detector.find(repaired, noise))[0]):
                break
            is_hit[new_hits], noise[new_hits] = True, np.nan
            repaired = _interpolate_hits(values, is_hit)

        y, x = np.nonzero(is_hit)
        hits = zip(
            *(column.tolist() for column in (x, y, values[y, x], repaired[y, x]))
        )
        image = np.where(is_hit, repaired + background, raw.image).astype(
            raw.image.dtype
        )
        yield image, raw.mask | COSMIC_RAY * is_hit, list(hits)

    passthrough_columns = [
        name for name in exposures.columns if name not in ("image", "mask", "hits")
    ]
    plane_schema = plane_ddl(exposures, ["image", "mask"])
    return map_rows(
        exposures,
        repair_exposure,
        f"{plane_schema}, {HITS_SCHEMA}",
        passthrough_columns,
    )


def explode_hits(repaired: DataFrame) -> DataFrame:
    """Explode repaired exposures into one row per hit."""
    return repaired.selectExpr(*EXPOSURE, "inline(hits)")


def _interpolate_hits(values: np.ndarray, is_hit: np.ndarray) -> np.ndarray:
    filled = np.where(is_hit, np.nan, values)
    padded = np.pad(filled, FILL_RADIUS, constant_values=np.nan)
    windows = sliding_window_view(padded, (len(FILL_TAPS),) * 2)
    filled[is_hit] = _reduce_windows(_weighted_mean, windows, *np.nonzero(is_hit))
    return filled


def _reduce_windows(
    statistic, windows: np.ndarray, y: np.ndarray, x: np.ndarray
) -> np.ndarray:
    """Apply `statistic` to the windows at the given pixels, in batches to limit memory use."""
    result = np.empty(len(y))
    for start in range(0, len(y), WINDOW_BATCH_SIZE):
        batch = slice(start, start + WINDOW_BATCH_SIZE)
        result[batch] = statistic(windows[y[batch], x[batch]])
    return result


def _weighted_mean(windows: np.ndarray) -> np.ndarray:
    values = windows.reshape(len(windows), -1)
    weights = np.outer(FILL_TAPS, FILL_TAPS).ravel() * ~np.isnan(values)
    with np.errstate(invalid="ignore"):
        mean = np.nansum(weights * values, axis=1) / weights.sum(axis=1)
    return np.clip(mean, np.fmin.reduce(values, axis=1), np.fmax.reduce(values, axis=1))


def _fine_structure(windows: np.ndarray) -> np.ndarray:
    """Compute fine structure. The sky is subtracted, so NaNs and negative 7 x 7 medians become 0."""
    median_3x3 = np.median(
        sliding_window_view(np.nan_to_num(windows), (3, 3), (1, 2)), axis=(3, 4)
    )
    median_7x7 = np.median(median_3x3, axis=(1, 2))
    return median_3x3[
        :, FINE_STRUCTURE_RADIUS - 1, FINE_STRUCTURE_RADIUS - 1
    ] - np.maximum(median_7x7, 0)
