"""PSF photometry and star/galaxy classification using each exposure's learned PSF model.

Summing a footprint misses the flux in the wings, especially for faint sources. A PSF fit recovers
it and weights every pixel by its inverse variance. Sources are classified by fitting one extra
term: the change in the PSF image when it is broadened (compare Desai et al. 2012).

An exposure's model is sent once, sorted ahead of its stamps, which are fitted in bounded batches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from math import pi

import numpy as np
from pyspark.sql import DataFrame

from lumatile.model import EXPOSURE
from lumatile.operators.arrow import map_groups
from lumatile.operators.sky.empirical_psf import STAMP_SIDE, PsfModel
from lumatile.operators.sky.exposures import SIZE_COLUMNS

STAMP_BATCH_SIZE = 512
FIT_COLUMNS = [
    "x",
    "y",
    "psf_flux",
    "psf_flux_err",
    "sky",
    "spread",
    "spread_err",
    "misfit",
    "coverage",
]
# Maximum offset of a fitted position from the centre of its stamp, in pixels per axis.
MAX_SHIFT = 1.5
WAVES_Y, WAVES_X = np.meshgrid(
    *[2 * pi * np.fft.fftfreq(STAMP_SIDE)] * 2, indexing="ij"
)
# Fourier multipliers for a stamp's change under an x shift, a y shift, and broadening by unit variance.
FOURIER_DERIVATIVES = np.array(
    [-1j * WAVES_X, -1j * WAVES_Y, np.expm1(-(WAVES_X**2 + WAVES_Y**2) / 2)]
)


@dataclass(frozen=True)
class PointSourceFitConfig:
    """The number of position-fitting iterations (`steps`) and the classification thresholds.

    A source is fitted if its usable pixels cover at least `min_coverage` of the PSF flux. It is
    classified as a star if its spread is within `tolerance` plus `significance` times its error.
    """

    steps: int = 4
    min_coverage: float = 0.5
    tolerance: float = 0.15
    significance: float = 3.0


def fit_point_sources(
    stamps: DataFrame,
    models: DataFrame,
    config: PointSourceFitConfig = PointSourceFitConfig(),
) -> DataFrame:
    """Fit each source from `extract_source_stamps` with its exposure's model from `train_psf_models`.

    `x`, `y` and `psf_flux` describe the best-fit point source, `sky` is the residual background,
    and `misfit` is the mean squared error in units of the variance. `spread` approximates the
    source's excess variance over the PSF, in square pixels. Pixels that are not clean or are
    contaminated by a neighbour are excluded; `coverage` is the PSF flux fraction on the others.

    `kind` is `star`, `extended` (a galaxy or a blend) or `sharp` (a cosmic ray). It is `obscured`
    if coverage is too low and `no_model` if there is no model; in both cases the fit is null.
    """

    def fit_exposure(rows: Iterator[tuple]) -> Iterator[tuple]:
        header = None
        for batch in batched(rows, STAMP_BATCH_SIZE):
            if batch[0].source_id is None:
                header, *batch = batch
            results = np.full((len(batch), len(FIT_COLUMNS)), np.nan)
            if batch and header is not None:
                results = _fit_gauss_newton(
                    batch, PsfModel.of(header), (header.width, header.height), config
                )
            for source, result in zip(batch, results, strict=True):
                yield source.source_id, source.flux, *result

    source_columns = (
        "source_id",
        "flux",
        "cx",
        "cy",
        "stamp",
        "stamp_variance",
        "crowded",
    )
    sources = stamps.where("source_id IS NOT NULL").select(*EXPOSURE, *source_columns)
    headers = models.select(
        *EXPOSURE, *SIZE_COLUMNS, "n_components", "degree", "basis", "trends"
    )
    combined = sources.unionByName(headers, allowMissingColumns=True)
    double_fields = (f"{name} double" for name in ("footprint_flux", *FIT_COLUMNS))
    fits = map_groups(
        combined,
        EXPOSURE,
        fit_exposure,
        ", ".join(["source_id bigint", *double_fields]),
        ["source_id"],
    )

    max_spread = f"{config.tolerance}D + {config.significance}D * spread_err"
    kind_expr = f"""CASE WHEN coverage IS NULL THEN 'no_model' WHEN spread IS NULL THEN 'obscured'
                    WHEN abs(spread) <= {max_spread} THEN 'star'
                    WHEN spread > 0 THEN 'extended' ELSE 'sharp' END AS kind"""
    return fits.selectExpr("*", kind_expr)


def _fit_gauss_newton(
    sources: list[tuple], model: PsfModel, size: tuple, config: PointSourceFitConfig
) -> np.ndarray:
    """Compute FIT_COLUMNS for a batch of sources using vectorized Gauss-Newton iterations."""
    values = np.array(
        [np.where(source.crowded, np.nan, source.stamp) for source in sources]
    )
    is_valid = ~np.isnan(values)
    inv_sigma = (
        np.where(is_valid, [source.stamp_variance for source in sources], np.inf)
        ** -0.5
    )
    values = np.where(is_valid, values, 0) * inv_sigma

    centres = np.array([(source.cx, source.cy) for source in sources])
    nearest_pixels = np.floor(centres + 0.5)
    spectra = np.fft.fft2(model.centred(centres, size))

    def build_basis_images(shifts: np.ndarray) -> np.ndarray:
        """Return each source's shifted PSF image and one image per entry of FOURIER_DERIVATIVES."""
        shift_x, shift_y = shifts.T[..., None, None]
        shifted = (
            spectra
            * np.exp(
                shift_x * FOURIER_DERIVATIVES[0] + shift_y * FOURIER_DERIVATIVES[1]
            )
        )[:, None]
        images = np.fft.ifft2(
            np.concatenate([shifted, shifted * FOURIER_DERIVATIVES], axis=1)
        ).real
        return images.reshape(len(sources), -1, STAMP_SIDE**2)

    def solve_least_squares(images: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the coefficients of a constant background and each image, with their standard errors."""
        design = np.insert(images, 0, 1, axis=1) * inv_sigma[:, None]
        covariance = np.linalg.pinv(design @ design.mT, hermitian=True)
        coefficients = (covariance @ design @ values[..., None])[..., 0]
        return coefficients.T, np.sqrt(covariance.diagonal(axis1=1, axis2=2)).T

    shifts = centres - nearest_pixels
    with np.errstate(all="ignore"):
        for _ in range(config.steps):
            (_, flux, *shift_coeffs), _ = solve_least_squares(
                build_basis_images(shifts)[:, :3]
            )
            step = np.clip(
                np.where(flux > 0, np.array(shift_coeffs) / flux, 0).T, -0.5, 0.5
            )
            shifts = np.clip(shifts + step, -MAX_SHIFT, MAX_SHIFT)
        images = build_basis_images(shifts)
        (sky, flux), (_, flux_err) = solve_least_squares(images[:, :1])
        (_, full_model_flux, *_, broadening), (*_, broadening_err) = (
            solve_least_squares(images)
        )
        squared_residuals = (
            values - (sky[:, None] + flux[:, None] * images[:, 0]) * inv_sigma
        ) ** 2
        # A spike can make the full model's flux negative, which must not flip the sign of the spread.
        scale = np.maximum(np.abs(full_model_flux), np.abs(flux))
        shape_metrics = (
            broadening / scale,
            broadening_err / scale,
            squared_residuals.sum(axis=1) / is_valid.sum(axis=1),
        )

    coverage = np.clip((images[:, 0] * is_valid).sum(axis=1), 0, 1)
    fits = np.column_stack(
        [nearest_pixels + shifts, flux, flux_err, sky, *shape_metrics]
    )
    fits[(coverage < config.min_coverage) | ~np.isfinite(fits).all(axis=1)] = np.nan
    return np.column_stack([fits, coverage])
