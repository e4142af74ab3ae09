"""Gaussian modelling of an image's point-spread function (PSF)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, median

from lumatile.functions.pixels import is_positive
from lumatile.model import EXPOSURE, NOT_GOOD_MASK, PATCH
from lumatile.operators.arrow import map_rows
from lumatile.operators.sky.exposures import planes_of
from lumatile.operators.staging import checkpoint
from lumatile.operators.stencils import gaussian_taps, separable_sum

KERNEL_RADIUS = 4
SOURCE_WIDTH_EXPR = "sqrt((mxx + myy) / 2)"


def select_stars(
    sources: DataFrame,
    min_snr: float = 10,
    min_width: float = 0.6,
    max_elongation: float = 0.3,
) -> DataFrame:
    """Select sources that look like single stars, adding their truncation-corrected width `sigma`.

    Cosmic rays are narrower than any star, and blends and stars on the edge are elongated.

    A footprint truncates a star's wings, especially for faint stars. With t the footprint's area
    over 2 pi sigma^2, the measured second moment is only sigma^2 * (1 - t / (e^t - 1)). This is
    solved for sigma by fixed-point iteration, and heavily truncated stars are filtered out.
    """
    elongation = "try_divide(hypot(mxx - myy, 2 * mxy), mxx + myy)"
    is_single_star = (
        f"{SOURCE_WIDTH_EXPR} >= {min_width}D AND {elongation} <= {max_elongation}D"
    )
    t = "area / (2 * pi() * s * s)"
    update_expr = f"{SOURCE_WIDTH_EXPR} / sqrt(greatest(1 - {t} / expm1({t}), 0.1D))"
    sigma_expr = (
        f"aggregate(sequence(1, 40), {SOURCE_WIDTH_EXPR}, (s, i) -> {update_expr})"
    )
    stars = sources.selectExpr(
        "*", f"if({is_single_star}, {sigma_expr}, NULL) AS sigma"
    )
    return stars.where(
        f"flux > {min_snr}D * flux_err AND area > 2 * pi() * sigma * sigma"
    )


def compute_star_widths(sources: DataFrame) -> DataFrame:
    """Compute `star_sigma`, the median corrected star width, for each exposure that has stars."""
    return (
        select_stars(sources)
        .groupBy(*EXPOSURE)
        .agg(median("sigma").alias("star_sigma"))
    )


def fit_psf_model(stars: DataFrame, ridge: float = 0.5) -> DataFrame:
    """Fit each exposure's PSF width as a plane: sigma_centre + slope_x * u + slope_y * w.

    u and w run from -1 to 1 across the sensor. The `ridge` penalty shrinks the slopes towards 0, so
    an exposure with few stars gets a nearly constant model instead of overfitting. fit_rms is the
    in-sample error, and holdout_rms is the leave-one-out cross-validation error.
    """
    normalized = checkpoint(
        stars.selectExpr(
            *EXPOSURE,
            "sigma",
            "(2 * cx + 1) / width - 1 AS u",
            "(2 * cy + 1) / height - 1 AS w",
        )
    )
    moments = [
        "int(count(*)) AS n_stars",
        *(f"avg({name}) AS mean_{name}" for name in ("sigma", "u", "w")),
        f"count(*) * var_pop(u) + {ridge}D AS uu",
        f"count(*) * var_pop(w) + {ridge}D AS ww",
        "count(*) * covar_pop(u, w) AS uw",
        "count(*) * covar_pop(u, sigma) AS us",
        "count(*) * covar_pop(w, sigma) AS ws",
    ]
    sums = normalized.groupBy(*EXPOSURE).agg(*map(expr, moments))
    models = sums.selectExpr(
        "*",
        "(ww * us - uw * ws) / (uu * ww - uw * uw) AS slope_x",
        "(uu * ws - uw * us) / (uu * ww - uw * uw) AS slope_y",
    ).selectExpr(
        "*", "mean_sigma - slope_x * mean_u - slope_y * mean_w AS sigma_centre"
    )

    # A star's leave-one-out error is its residual divided by one minus its leverage.
    du, dw = "(u - mean_u)", "(w - mean_w)"
    slope_leverage = f"(ww * {du} * {du} - 2 * uw * {du} * {dw} + uu * {dw} * {dw}) / (uu * ww - uw * uw)"
    residuals = normalized.join(models, EXPOSURE).selectExpr(
        "*",
        "sigma - sigma_centre - slope_x * u - slope_y * w AS residual",
        f"1 / n_stars + {slope_leverage} AS leverage",
    )
    return residuals.groupBy(*EXPOSURE).agg(
        *(
            F.max(name).alias(name)
            for name in ("n_stars", "sigma_centre", "slope_x", "slope_y")
        ),
        expr("sqrt(avg(residual * residual)) AS fit_rms"),
        expr("sqrt(avg(pow(try_divide(residual, 1 - leverage), 2))) AS holdout_rms"),
    )


def match_psf(
    exposures: DataFrame,
    target: float,
    radius: int = KERNEL_RADIUS,
    area_variance: bool = False,
) -> DataFrame:
    """Convolve exposures with a known `seeing` to the PSF width `target`; wider ones are not convolved.

    The kernel is normalized over the good pixels that it covers, so edges and gaps do not
    darken the image. Pixels that are not good become null. For overlapping tiles, the outermost
    `radius` pixels of the overlap are no longer valid afterwards.

    Convolution reduces per-pixel noise, but not the noise in a source's flux. With `area_variance`,
    the variance plane holds each pixel's contribution to the variance of a sum, as detection requires.
    """

    def match_exposure(exposure):
        image, variance, _ = planes_of(exposure).usable(NOT_GOOD_MASK)
        if exposure.seeing < target:
            is_valid = ~np.isnan(image)
            taps = gaussian_taps(target**2 - exposure.seeing**2, radius)

            def convolve(plane, weights):
                return separable_sum(
                    np.pad(np.where(is_valid, plane, 0.0), radius), weights
                )[is_valid]

            weight_sum = convolve(1.0, taps)
            image[is_valid] = convolve(image, taps) / weight_sum
            variance_taps = taps * taps.sum() if area_variance else taps**2
            variance[is_valid] = convolve(variance, variance_taps) / weight_sum**2
        yield max(exposure.seeing, target), image, variance

    passthrough_columns = [
        name
        for name in exposures.columns
        if name not in ("seeing", "image", "variance")
    ]
    schema = "seeing double, image array<double>, variance array<double>"
    return map_rows(
        exposures.where(is_positive("seeing")),
        match_exposure,
        schema,
        passthrough_columns,
    )


def coadd_psf(
    inputs: DataFrame, radius: int = KERNEL_RADIUS, keys: list[str] = PATCH
) -> DataFrame:
    """Compute the weighted mean of the inputs' normalized kernels per `keys`, at offsets dx and dy.

    `inputs` must have the key columns, weight and seeing; n_inputs counts rows with a valid seeing.
    """
    offsets = f"sequence({-radius}, {radius})"
    profiles = inputs.where(is_positive("seeing")).selectExpr(
        *keys,
        "weight",
        f"transform({offsets}, d -> exp(-pow(d / seeing, 2) / 2)) AS profile",
    )
    taps = (
        profiles.selectExpr(
            "*", "pow(aggregate(profile, 0D, (a, b) -> a + b), 2) AS total"
        )
        .selectExpr("*", f"explode({offsets}) AS dx")
        .selectExpr("*", f"explode({offsets}) AS dy")
    )
    kernel_value = f"profile[dx + {radius}] * profile[dy + {radius}] / total"
    return taps.groupBy(*keys, "dx", "dy").agg(
        expr(f"sum(weight * {kernel_value}) / sum(weight) AS kernel_v"),
        count("*").alias("n_inputs"),
    )
