"""Single-exposure calibration: background subtraction, source detection and measurement.

All steps run in one kernel and each exposure is one row, so its pixels are read once, its
background is fitted once and no shuffle is needed.
"""

from collections import namedtuple
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from lumatile.model import EXPOSURE, NOT_CLEAN_MASK
from lumatile.operators.arrow import map_rows
from lumatile.operators.sky.background import (
    BIN_SIZE,
    ExposureAnalyzer,
    estimate_background,
    subtract_background,
)
from lumatile.operators.sky.deblending import find_nearest_peaks
from lumatile.operators.sky.detection import (
    MEASUREMENT_COLUMNS,
    DetectionConfig,
    is_local_peak,
    label_connected_components,
)
from lumatile.operators.sky.exposures import SIZE_COLUMNS, PixelSource
from lumatile.operators.tiles import SQUARE_SIDE

# A source is used to estimate the PSF width if flux / flux_err exceeds this threshold.
BRIGHT_THRESHOLD = 20
SOURCE_SCHEMA = f"""child_id bigint, source_id bigint, n_children int, area int,
                   {", ".join(f"{name} double" for name in MEASUREMENT_COLUMNS[1:])}"""
CATALOG_SCHEMA = f"sources array<struct<{SOURCE_SCHEMA}>>"

Source = namedtuple(
    "Source", ["child_id", "source_id", "n_children", *MEASUREMENT_COLUMNS]
)


def calibrate(
    exposures: DataFrame,
    detector: DetectionConfig = DetectionConfig(),
    bin_size: int = BIN_SIZE,
    deblend: bool = False,
    source: PixelSource = PixelSource(),
    overlap: int = 0,
    side: int = SQUARE_SIDE,
) -> DataFrame:
    """Return the tiles of `subtract_background` with per-exposure source measurements added.

    `n_sources` is the source count, `psf_sigma` is the median width of the bright sources, and the
    first tile holds the catalog in `sources`. With `deblend`, each source is split into one child
    per peak, and the children are counted, measured and listed instead.
    """
    analyzer = make_source_analyzer(detector, deblend)
    return subtract_background(
        exposures, bin_size, source, overlap, side, inspection=analyzer
    )


def make_source_analyzer(detector: DetectionConfig, deblend: bool) -> ExposureAnalyzer:
    """Create the analyzer that detects and measures sources after background subtraction."""
    find_sources = partial(survey, detector=detector, deblend=deblend)
    return ExposureAnalyzer(
        ("n_sources int", "psf_sigma double", CATALOG_SCHEMA), find_sources
    )


def build_source_catalog(calibrated: DataFrame) -> DataFrame:
    """Explode calibrated tiles into one row per source or child, in exposure coordinates."""
    return calibrated.selectExpr(*EXPOSURE, "inline(sources)", "psf_sigma")


def exposure_sources(
    exposures: DataFrame,
    detector: DetectionConfig = DetectionConfig(),
    bin_size: int = BIN_SIZE,
) -> DataFrame:
    """Detect sources in each exposure's clean pixels. Tasks output only the catalog, not pixels."""

    def find_sources(exposure):
        values, variance, _ = PixelSource().read(exposure).usable(NOT_CLEAN_MASK)
        if not np.isnan(values).all():
            yield survey(
                values - estimate_background(values, bin_size),
                variance,
                detector,
                False,
            )[-1:]

    keys = [*EXPOSURE, *SIZE_COLUMNS]
    catalogs = map_rows(
        exposures.select(*keys, *PixelSource().columns),
        find_sources,
        CATALOG_SCHEMA,
        keys,
    )
    return catalogs.selectExpr(*keys, "inline(sources)").drop("child_id", "n_children")


def survey(
    values: np.ndarray, variance: np.ndarray, detector: DetectionConfig, deblend: bool
) -> tuple:
    """Detect and measure the sources in a background-subtracted image. Runs in a kernel.

    Returns n_sources, psf_sigma and a list with one tuple per source.
    """
    snr = detector.signal_to_noise(values, variance)
    y, x = np.nonzero(snr > detector.threshold)
    if not len(y):
        return 0, None, []
    labels = label_connected_components(y, x, values.shape)
    pixel_anchors = (
        _assign_pixels_to_peaks(
            np.column_stack([y, x]), labels, is_local_peak(snr, y, x)
        )
        if deblend
        else labels
    )
    anchors, child_index = np.unique(pixel_anchors, return_inverse=True)

    v = values[y, x]
    dx = x - x[pixel_anchors]
    dy = y - y[pixel_anchors]
    flux = np.bincount(child_index, v)
    flux_err = np.sqrt(np.bincount(child_index, variance[y, x]))
    peak = np.full(len(anchors), -np.inf)
    weights = np.maximum(v, 0)
    np.maximum.at(peak, child_index, v)
    with np.errstate(invalid="ignore"):
        moments = [
            np.bincount(child_index, weights * term)
            for term in (dx, dy, dx**2, dy**2, dx * dy)
        ]
        ex, ey, exx, eyy, exy = moments / np.bincount(child_index, weights)
    mxx = np.abs(exx - ex * ex)
    myy = np.abs(eyy - ey * ey)

    pixel_ids = y * values.shape[1] + x
    parents = labels[anchors]
    ids_and_counts = (
        pixel_ids[anchors],
        pixel_ids[parents],
        np.bincount(parents)[parents],
        np.bincount(child_index),
    )
    measurements = (
        flux,
        flux_err,
        peak,
        x[anchors] + ex,
        y[anchors] + ey,
        mxx,
        myy,
        exy - ex * ey,
    )
    widths = np.sqrt((mxx + myy) / 2)[flux > BRIGHT_THRESHOLD * flux_err]
    rows = list(
        zip(
            *(column.tolist() for column in (*ids_and_counts, *measurements)),
            strict=True,
        )
    )
    return len(rows), np.median(widths) if widths.size else None, rows


def _assign_pixels_to_peaks(
    pixels: np.ndarray, labels: np.ndarray, is_peak: np.ndarray
) -> np.ndarray:
    """Return, for each pixel, the index of the nearest peak within the same source."""
    peaks = np.flatnonzero(is_peak)
    peak_by_label = np.zeros(len(labels), np.intp)
    peak_by_label[labels[peaks]] = peaks
    nearest = peak_by_label[labels]

    blended = np.flatnonzero(
        np.bincount(labels[peaks], minlength=len(labels))[labels] > 1
    )
    blended = blended[np.argsort(labels[blended], kind="stable")]
    for start, end in pairwise(
        np.flatnonzero(np.diff(labels[blended], prepend=-1, append=-1))
    ):
        source_indices = blended[start:end]
        source_peaks = source_indices[is_peak[source_indices]]
        nearest[source_indices] = source_peaks[
            find_nearest_peaks(pixels[source_indices], pixels[source_peaks])
        ]
    return nearest
