"""Empirical point spread function (PSF) models, fitted to each exposure's stars with no assumed profile.

Star cutouts (*stamps*) are centred and normalized to unit flux. Their mean and principal components
form a basis, and each component's coefficient is a polynomial in the sensor position (Lupton et al.
2001, Jee et al. 2007). Only stamps are shuffled out of the task that reads the exposure, and each
model is a few kilobytes.
"""

from dataclasses import dataclass
from math import floor, pi, sqrt
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumatile.model import EXPOSURE, NOT_CLEAN_MASK
from lumatile.operators.arrow import map_groups, map_rows
from lumatile.operators.sky.background import BIN_SIZE, estimate_background
from lumatile.operators.sky.calibration import SOURCE_SCHEMA, Source, survey
from lumatile.operators.sky.detection import DetectionConfig
from lumatile.operators.sky.exposures import PLANE_COLUMNS, SIZE_COLUMNS, planes_of
from lumatile.operators.sky.psf import KERNEL_RADIUS

STAMP_RADIUS = 6
STAMP_SIDE = 2 * STAMP_RADIUS + 1
STAMP_BORDER_MASK = np.pad(
    np.zeros((STAMP_SIDE - 2,) * 2, bool), 1, constant_values=True
).ravel()
# A source's wings are assumed to extend this many pixels beyond its equivalent-area radius.
WING_MARGIN = 1.5
# Reject a pixel whose residual exceeds this many sigmas plus this fraction of the model value.
OUTLIER_DEVIATIONS, OUTLIER_SHARE = 4.0, 0.3
# Reject a star as a likely galaxy or blend if its misfit exceeds this multiple of the median.
OUTLIER_MISFIT_THRESHOLD = 2.5
# Minimum number of stars per polynomial term.
STARS_PER_TERM = 3
PSF_MODEL_SCHEMA = """width int, height int, n_stars int, n_used int, n_components int, degree int,
           basis array<double>, trends array<double>"""


@dataclass(frozen=True)
class PsfTrainingConfig:
    """PSF training settings, including the maximum number of `components` and polynomial `degree`.

    Each component's degree is chosen by leave-one-out cross-validation, and the component is dropped
    if the best degree is 0. Few or faint stars therefore give a constant model rather than a noisy
    one. The fit runs for `passes` iterations, each imputing missing and outlier pixels from the
    previous model.
    """

    components: int = 4
    degree: int = 2
    min_stars: int = 5
    passes: int = 5


class PsfModel(NamedTuple):
    """Executor-side PSF model: the mean stamp and principal components, each with a polynomial."""

    degree: int
    basis: np.ndarray
    trends: np.ndarray

    @staticmethod
    def of(row: tuple) -> "PsfModel":
        n = row.n_components + 1
        return PsfModel(row.degree, row.basis.reshape(n, -1), row.trends.reshape(-1, n))

    def centred(self, centres: np.ndarray, size: tuple) -> np.ndarray:
        """Return the PSF at each (cx, cy) row, centred in a stamp and normalized to unit flux.

        Stars bias the local background estimate upwards, so their stamps are oversubtracted. The
        offset is measured on the stamp border and removed, as it would otherwise reduce their flux.
        """
        psfs = _polynomial_terms(centres, size, self.degree) @ self.trends @ self.basis
        psfs -= psfs[:, STAMP_BORDER_MASK].mean(axis=1, keepdims=True)
        return (psfs / psfs.sum(axis=1, keepdims=True)).reshape(
            -1, STAMP_SIDE, STAMP_SIDE
        )

    def stamps(self, centres: np.ndarray, size: tuple) -> np.ndarray:
        """Render a point source at each (cx, cy) row, on a stamp centred on the nearest pixel."""
        centred = (
            _polynomial_terms(centres, size, self.degree) @ self.trends @ self.basis
        )
        return _fourier_shift(
            centred.reshape(-1, STAMP_SIDE, STAMP_SIDE), _subpixel_offsets(centres)
        )


def extract_source_stamps(
    exposures: DataFrame,
    detector: DetectionConfig = DetectionConfig(),
    bin_size: int = BIN_SIZE,
) -> DataFrame:
    """Return the same sources as `exposure_sources` with their stamps, or a `reason` if there are none.

    `stamp` and `stamp_variance` are null where a pixel is not clean, and `crowded` marks pixels
    contaminated by another source. `psf_sigma` is the exposure-level value measured by calibration.
    """

    def extract_stamps(exposure):
        reason = getattr(exposure, "reason", None)
        if reason is None:
            values, variance, _ = planes_of(exposure).usable(NOT_CLEAN_MASK)
            reason = "no_clean_pixels" if np.isnan(values).all() else None
        if reason is None:
            values -= estimate_background(values, bin_size)
            _, psf_sigma, detections = survey(values, variance, detector, deblend=False)
            sources = [
                source
                for source in map(Source._make, detections)
                if np.isfinite(source.cx)
            ]
            reason = None if sources else "no_sources"
        if reason is not None:
            yield reason, *[None] * (len(Source._fields) + 4)
            return
        pad_width = [(0, 0), *[(STAMP_RADIUS, STAMP_RADIUS)] * 2]
        planes = np.pad([values, variance], pad_width, constant_values=np.nan)
        source_counts = np.zeros(planes.shape[1:], np.int32)
        for source in sources:
            window, aperture = _circular_aperture(
                source, floor(_source_radius(source)) + 1, source_counts.shape
            )
            source_counts[window] += aperture
        for source in sources:
            window, aperture = _circular_aperture(
                source, STAMP_RADIUS, source_counts.shape
            )
            # Copy, because views would keep whole exposures in memory until the batch is full.
            yield None, *source, psf_sigma, *planes[:, *window].copy(), source_counts[
                window
            ] > aperture

    output_schema = f"""reason string, {SOURCE_SCHEMA}, psf_sigma double, stamp array<double>,
                  stamp_variance array<double>, crowded array<boolean>"""
    keys = [*EXPOSURE, *SIZE_COLUMNS]
    reason_columns = [name for name in exposures.columns if name == "reason"]
    stamps = map_rows(
        exposures.select(*keys, *reason_columns, *PLANE_COLUMNS),
        extract_stamps,
        output_schema,
        keys,
    )
    return stamps.drop("child_id", "n_children")


def mark_holdout_stars(stars: DataFrame, every: int = 4) -> DataFrame:
    """Flag one in `every` stars of each exposure as `held_out`, spread evenly down the sensor."""
    row_number = F.row_number().over(Window.partitionBy(*EXPOSURE).orderBy("source_id"))
    return stars.withColumn("held_out", row_number % every == 0)


def train_psf_models(
    stars: DataFrame, config: PsfTrainingConfig = PsfTrainingConfig()
) -> DataFrame:
    """Fit a model for each exposure with enough stars. `n_used` counts the inliers among `n_stars`."""

    def fit_exposure(group):
        if len(group := list(group)) < config.min_stars:
            return
        size = (group[0].width, group[0].height)
        shape = (-1, STAMP_SIDE, STAMP_SIDE)
        values = np.reshape(
            [np.where(star.crowded, np.nan, star.stamp) for star in group], shape
        )
        variance = np.reshape([star.stamp_variance for star in group], shape)
        centres = np.array([(star.cx, star.cy) for star in group])
        fluxes = np.array([star.flux for star in group])
        model, n_used = _fit_psf_model(values, variance, centres, fluxes, size, config)
        yield *size, len(group), n_used, len(model.basis) - 1, *model

    return map_groups(stars, EXPOSURE, fit_exposure, PSF_MODEL_SCHEMA, ["source_id"])


def evaluate_psf(
    models: DataFrame, positions: DataFrame, radius: int = KERNEL_RADIUS
) -> DataFrame:
    """Add a `psf` column with the model evaluated at each (visit, ccd, cx, cy) row.

    The PSF covers the pixels within `radius` of the nearest pixel in row-major order, and sums to 1.
    Positions on exposures without a model are dropped.
    """
    if not 0 <= radius <= STAMP_RADIUS:
        raise ValueError(f"a model reaches {STAMP_RADIUS} pixels from its centre")

    def predict(row):
        (stamp,) = PsfModel.of(row).stamps(np.array([[row.cx, row.cy]]), row.sensor)
        core = _crop_stamp(stamp, radius)
        yield (
            core / core.sum() if core.sum() > 0 else np.full(core.shape, 1 / core.size),
        )

    model_columns = (
        "array(width, height) AS sensor",
        "n_components",
        "degree",
        "basis",
        "trends",
    )
    joined = positions.join(
        models.selectExpr(*EXPOSURE, *model_columns).hint("merge"), EXPOSURE
    )
    return map_rows(joined, predict, "psf array<double>", positions.columns)


def compute_star_misfits(predictions: DataFrame) -> DataFrame:
    """Compute the variance-normalized mean squared error between each star's stamp and its `psf`.

    `misfit` scores the model and `gaussian_misfit` scores a circular Gaussian of width `psf_sigma`,
    each at its best-fit flux and over clean pixels only. A perfect model scores about 1.
    """

    def score_star(star):
        radius = round(sqrt(star.psf.size)) // 2
        values, variance = (
            _crop_stamp(p, radius).ravel() for p in (star.stamp, star.stamp_variance)
        )
        dx, dy = np.arange(-radius, radius + 1) - _subpixel_offsets(
            np.array([[star.cx], [star.cy]])
        )
        gaussian = np.exp(
            -(dx**2 + dy[:, None] ** 2) / (2 * (star.psf_sigma or np.nan) ** 2)
        )
        clean = ~np.isnan(values)
        profiles = np.array([star.psf, gaussian.ravel()])[:, clean] / np.sqrt(
            variance[clean]
        )
        observed = values[clean] / np.sqrt(variance[clean])
        with np.errstate(all="ignore"):
            best_fit = (
                profiles * (profiles @ observed / (profiles**2).sum(axis=1))[:, None]
            )
            yield ((observed - best_fit) ** 2).sum(axis=1) / len(observed)

    keys = [*EXPOSURE, "source_id", "held_out"]
    return map_rows(
        predictions, score_star, "misfit double, gaussian_misfit double", keys
    )


def _fit_psf_model(
    values: np.ndarray,
    variance: np.ndarray,
    centres: np.ndarray,
    fluxes: np.ndarray,
    size: tuple,
    config: PsfTrainingConfig,
) -> tuple[PsfModel, int]:
    """Fit the model iteratively, starting from the median stamp because it is robust to outliers."""
    offsets = _subpixel_offsets(centres)
    is_valid = ~np.isnan(values)
    values = np.where(is_valid, values, 0)
    precision = np.where(is_valid, 1 / variance, 0)
    measured_fluxes = fluxes = fluxes[:, None, None]
    median = np.median(_fourier_shift(values / fluxes, -offsets), axis=0)
    expected = _fourier_shift(np.broadcast_to(median, values.shape), offsets)

    def sum_pixels(planes: np.ndarray) -> np.ndarray:
        return planes.sum(axis=(1, 2), keepdims=True)

    for _ in range(max(config.passes, 1)):
        excess = np.abs(values - fluxes * expected) - OUTLIER_SHARE * fluxes * np.abs(
            expected
        )
        weights = precision * (excess * np.sqrt(precision) < OUTLIER_DEVIATIONS)
        overlap = sum_pixels(weights * values * expected)
        power = sum_pixels(weights * expected**2)
        fluxes = np.divide(
            overlap, power, out=measured_fluxes.copy(), where=overlap > 0
        )

        # Weight by the PSF so that background pixels do not dilute the misfit of an extended source.
        psf_weights = np.abs(expected) * is_valid
        errors = sum_pixels(psf_weights * precision * (values - fluxes * expected) ** 2)
        misfits = np.divide(
            errors, sum_pixels(psf_weights), out=np.zeros_like(errors), where=errors > 0
        )
        inliers = (
            misfits <= OUTLIER_MISFIT_THRESHOLD * max(np.median(misfits), 1)
        ).ravel()
        star_weights = ((1 + fluxes**2 * power) / np.maximum(misfits, 1)).ravel()

        centred = _fourier_shift(
            np.where(weights > 0, values / fluxes, expected), -offsets
        )
        model = _fit_pca_model(
            centred[inliers], star_weights[inliers], centres[inliers], size, config
        )
        expected = model.stamps(centres, size)
    return model, int(inliers.sum())


def _fit_pca_model(
    stamps: np.ndarray,
    weights: np.ndarray,
    centres: np.ndarray,
    size: tuple,
    config: PsfTrainingConfig,
) -> PsfModel:
    stamps = stamps.reshape(len(stamps), -1)
    sqrt_weights = np.sqrt(weights / weights.sum())[:, None]
    mean = (sqrt_weights**2 * stamps).sum(axis=0)
    deviations = sqrt_weights * (stamps - mean)
    terms = sqrt_weights * _polynomial_terms(centres, size, config.degree)
    components = np.linalg.svd(deviations, full_matrices=False).Vh[: config.components]
    scores = deviations @ components.T

    trends = np.zeros((terms.shape[1], len(components)))
    best_errors = np.full(len(components), np.inf)
    for degree in range(config.degree + 1):
        n_terms = (degree + 1) * (degree + 2) // 2
        if degree and len(stamps) < STARS_PER_TERM * n_terms:
            break
        design = terms[:, :n_terms]
        inverse = np.linalg.pinv(terms[:, :n_terms], 1e-6)
        # A star's leave-one-out error is its residual divided by (1 - leverage).
        loo_divisor = np.maximum(
            1 - (design * inverse.T).sum(axis=1, keepdims=True), 1e-9
        )
        errors = (((scores - design @ inverse @ scores) / loo_divisor) ** 2).sum(axis=0)
        improved = errors < best_errors
        trends[:n_terms, improved], best_errors[improved] = (inverse @ scores)[
            :, improved
        ], errors[improved]

    is_varying = trends[1:].any(axis=0)
    trends = np.column_stack([np.eye(len(trends), 1), trends[:, is_varying]])
    return PsfModel(config.degree, np.vstack([mean, components[is_varying]]), trends)


def _polynomial_terms(centres: np.ndarray, size: tuple, degree: int) -> np.ndarray:
    """Return the monomials, in ascending degree, of sensor coordinates normalized to [-1, 1]."""
    u, w = np.clip((2 * centres + 1) / size - 1, -1, 1).T
    return np.column_stack(
        [u ** (n - i) * w**i for n in range(degree + 1) for i in range(n + 1)]
    )


def _subpixel_offsets(centres: np.ndarray) -> np.ndarray:
    return centres - np.floor(centres + 0.5)


def _fourier_shift(stamps: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Shift each stamp by a subpixel (x, y) offset, in the Fourier domain to avoid blurring."""
    phase_x, phase_y = np.exp(
        -2j * pi * offsets.T[..., None] * np.fft.fftfreq(STAMP_SIDE)
    )
    return np.fft.ifft2(
        np.fft.fft2(stamps) * phase_y[:, :, None] * phase_x[:, None, :]
    ).real


def _crop_stamp(stamp: np.ndarray, radius: int) -> np.ndarray:
    crop = slice(STAMP_RADIUS - radius, STAMP_RADIUS + radius + 1)
    return stamp.reshape(STAMP_SIDE, STAMP_SIDE)[crop, crop]


def _source_radius(source: Source) -> float:
    return sqrt(source.area / pi) + WING_MARGIN


def _circular_aperture(
    source: Source, radius: int, shape: tuple
) -> tuple[tuple, np.ndarray]:
    """Return a source's square window and aperture mask in an image padded by `STAMP_RADIUS`."""
    cy, cx = centre = source.cy + STAMP_RADIUS, source.cx + STAMP_RADIUS
    nearest = (floor(c - STAMP_RADIUS + 0.5) + STAMP_RADIUS for c in centre)
    limits = zip(nearest, shape, strict=True)
    window = tuple(slice(max(c - radius, 0), min(c + radius + 1, n)) for c, n in limits)
    y, x = np.ogrid[window]
    return window, np.hypot(y - cy, x - cx) <= _source_radius(source)
