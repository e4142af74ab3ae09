"""Tests for point spread function (PSF) models on synthetic and sample star fields."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lumatile.operators.sky.empirical_psf import evaluate_psf
from lumatile.plans.characterization import build_psf_models
from lumatile.queries import exposures
from lumatile.queries.exposures_sql import (
    CALIBRATE_EXPOSURES,
    EXPOSURE_SOURCES,
    SUBTRACTED_PIXELS,
)
from lumatile.queries.inputs_sql import IS_CLEAN_PIXEL
from lumatile.sources.tables import table_path
from tests.support.compare import assert_same_rows, rows_of
from tests.support.phantoms import make_exposure_upload, make_raw_df
from tests.support.sessions import connect_duckdb, get_sample_folder

SHAPE = (160, 176)
STAR_POSITIONS = np.mgrid[10:170:16, 10:155:16].reshape(2, -1).T
STAR_POSITIONS = STAR_POSITIONS + np.random.default_rng(1).uniform(
    -1, 1, STAR_POSITIONS.shape
)


def widening(dx, dy, x, y):
    """Evaluate a circular Gaussian PSF whose width increases with x and decreases with y."""
    sigma = (
        1.3 + 0.2 * ((2 * x + 1) / SHAPE[1] - 1) - 0.1 * ((2 * y + 1) / SHAPE[0] - 1)
    )
    return np.exp(-(dx**2 + dy**2) / (2 * sigma**2)) / sigma**2


def winged(dx, dy, x, y):
    """Evaluate a Moffat PSF whose diagonal ellipticity changes sign along x."""
    cross_coeff = 0.4 * ((2 * x + 1) / SHAPE[1] - 1)
    return (1 + (dx**2 + dy**2 + cross_coeff * dx * dy) / 12) ** -5


def field(profile) -> np.ndarray:
    rows, columns = np.indices(SHAPE)
    return sum(3000 * profile(columns - x, rows - y, x, y) for x, y in STAR_POSITIONS)


def test_recovers_injected_psf_width_gradient(spark, tmp_path):
    uploads_df = make_raw_df(
        spark, "rich_exposures", [make_exposure_upload(1, 1, 1, field(widening))]
    )
    uploads_df.write.parquet(table_path(tmp_path, "rich_exposures"))
    (model,) = exposures.star_field_psf_models(spark, str(tmp_path)).collect()
    assert model.n_stars == len(STAR_POSITIONS) and model.holdout_rms < 0.01
    expected = pytest.approx((1.3, 0.2, -0.1), abs=0.015)
    assert (model.sigma_centre, model.slope_x, model.slope_y) == expected


def test_fits_spatially_varying_psf_despite_outliers_and_bad_pixels(spark, output):
    stars, (rows, columns) = field(winged), np.indices(SHAPE)
    # Inject synthetic defects: galaxies, cosmic ray hits near stars, and missing pixels.
    for x, y in STAR_POSITIONS[::13]:
        stars += 400 * np.exp(-((columns - x) ** 2 + (rows - y) ** 2) / 9)
    for x, y in STAR_POSITIONS[5::11].astype(int):
        stars[y + 2, x - 2] += 500
    stars.ravel()[::397] = np.nan
    blank = np.zeros((20, 20))
    uploads = [
        make_exposure_upload(1, 1, 1, stars),
        make_exposure_upload(2, 1, 2, blank),
        make_exposure_upload(3, 1, 3, stars[:36, :36]),
        make_exposure_upload(4, 1, 4, blank, mask=[1] * 400),
        make_exposure_upload(5, 1, 5, blank, image=None),
    ]

    build_psf_models(make_raw_df(spark, "rich_exposures", uploads), output)

    assert rows_of(
        spark.read.parquet(f"{output}/rejected_exposures"), "ccd", "reason"
    ) == list(
        enumerate(["no_sources", "too_few_stars", "no_clean_pixels", "bad_planes"], 2)
    )
    (check,) = spark.read.parquet(f"{output}/psf_checks").collect()
    assert check.misfit < 2 and check.gaussian_misfit > 20 * check.misfit

    positions = [(1, 1, 18.3, 34.5), (1, 1, 88.0, 80.0), (1, 1, 160.7, 140.2)]
    positions = spark.createDataFrame(
        positions, "visit long, ccd int, cx double, cy double"
    )
    for row in evaluate_psf(
        spark.read.parquet(f"{output}/psf_models"), positions
    ).collect():
        nearest_pixel, (dy, dx) = (
            np.floor(np.add((row.cx, row.cy), 0.5)),
            np.mgrid[-4:5, -4:5],
        )
        true_psf = winged(
            nearest_pixel[0] + dx - row.cx,
            nearest_pixel[1] + dy - row.cy,
            row.cx,
            row.cy,
        ).ravel()
        np.testing.assert_allclose(
            row.psf, true_psf / true_psf.sum(), atol=0.015 * max(row.psf)
        )


def test_held_out_stars_do_not_affect_model(spark, tmp_path):
    def fit_model(stars: np.ndarray, name: str):
        uploads_df = make_raw_df(
            spark, "rich_exposures", [make_exposure_upload(1, 1, 1, stars)]
        )
        return build_psf_models(uploads_df, str(tmp_path / name)).checkpoint()

    stars = field(widening)[:68, :68]
    baseline_df = fit_model(stars, "first")
    for star in baseline_df.where("held_out").collect():
        stars[round(star.cy), round(star.cx)] *= 0.7
    perturbed_df = fit_model(stars, "second")

    assert baseline_df.where("held_out").count() == 4
    assert_same_rows(
        perturbed_df.where("NOT held_out"), baseline_df.where("NOT held_out")
    )


def test_sample_models_outperform_gaussian_on_held_out_stars(spark):
    data_dir = get_sample_folder("sf0.01")
    connection = connect_duckdb(data_dir)
    predicted_df = exposures.empirical_psf_models(spark, data_dir).checkpoint()
    sums_df = predicted_df.groupBy("visit", "ccd", "source_id").agg(
        count("psf_v"), F.sum("psf_v")
    )
    assert {(n, round(total, 9)) for *_, n, total in sums_df.collect()} == {(81, 1)}

    connection.register("predicted", predicted_df.toArrow())
    ((n_held_out, misfit, gaussian_misfit),) = connection.sql(f"""
        WITH ccd_exposures AS (FROM rich_exposures),
        placed AS (
            SELECT visit, ccd, source_id, psf_v AS p,
                   floor(cx + 0.5) + dx AS x, floor(cy + 0.5) + dy AS y,
                   exp(-((x - cx) ^ 2 + (y - cy) ^ 2) / (2 * psf_sigma ^ 2)) AS g
            FROM predicted JOIN ({EXPOSURE_SOURCES}) USING (visit, ccd, source_id)
            JOIN ({CALIBRATE_EXPOSURES}) USING (visit, ccd)
            WHERE held_out
        ),
        stars AS (
            SELECT avg(v * v * w) - avg(v * p * w) ^ 2 / avg(p * p * w) AS misfit,
                   avg(v * v * w) - avg(v * g * w) ^ 2 / avg(g * g * w) AS gaussian_misfit
            FROM placed JOIN (SELECT *, 1 / variance AS w FROM ({SUBTRACTED_PIXELS}) WHERE {IS_CLEAN_PIXEL})
                USING (visit, ccd, x, y)
            GROUP BY visit, ccd, source_id
        )
        SELECT count(*), median(misfit), median(gaussian_misfit) FROM stars
    """).fetchall()
    assert n_held_out > 50 and misfit < 0.8 * gaussian_misfit
