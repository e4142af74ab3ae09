"""Tests for photometry and PSF matching with empirical PSF models on synthetic star fields."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnan

from lumatile.model import BAD, EXPOSURE, SAT
from lumatile.operators.sky.empirical_psf import PSF_MODEL_SCHEMA
from lumatile.operators.sky.model_matching import TargetBlur, match_to_model
from lumatile.operators.sky.point_sources import STAMP_BATCH_SIZE, fit_point_sources
from lumatile.operators.staging import BROADCAST_BYTES_CONF_KEY
from lumatile.plans.characterization import fit_sources, match_exposure_psfs
from lumatile.queries import exposures
from lumatile.queries.exposures_sql import EXPOSURE_SOURCES
from tests.support.compare import rows_of
from tests.support.phantoms import make_exposure_upload, make_raw_df, make_star_field
from tests.test_blur_models import STAR_POSITIONS, SHAPE, field, widening, winged

STAMPS_SCHEMA = """visit long, ccd int, source_id long, flux double, cx double, cy double,
            stamp array<double>, stamp_variance array<double>, crowded array<boolean>"""
# Flux of each star in a field generated with the `widening` PSF profile.
FLUX = 2 * np.pi * 3000


def point(sigma: float, x: float = 0, y: float = 0) -> np.ndarray:
    return make_star_field(
        (13, 13), [(6 + x, 6 + y, 1 / (2 * np.pi * sigma**2))], sigma
    ).ravel()


def make_gaussian_models(spark, sigma_by_ccd: dict[int, float]):
    """Build a Gaussian PSF model per CCD, offset to simulate background oversubtraction."""
    stamps = {
        ccd: (point(sigma) - 5e-4).tolist() for ccd, sigma in sigma_by_ccd.items()
    }
    rows = [(1, ccd, 40, 40, 9, 9, 0, 0, stamp, [1.0]) for ccd, stamp in stamps.items()]
    return spark.createDataFrame(rows, f"visit long, ccd int, {PSF_MODEL_SCHEMA}")


def test_psf_fit_is_unbiased_with_calibrated_uncertainties(spark):
    rng = np.random.default_rng(0)
    n_sources = 2 * STAMP_BATCH_SIZE
    offsets = rng.uniform(-0.5, 0.5, (n_sources, 2))
    rows = []
    for source_id, offset in enumerate(offsets):
        stamp = 2000 * point(1.3, *offset) + rng.normal(-2, 3, 169)
        # Simulate a bright neighbour contaminating the first three rows of the stamp.
        stamp[:39] += 500
        crowded = [True] * 39 + [False] * 130
        rows.append(
            (1, 1, source_id, 1.0, 20.0, 20.0, stamp.tolist(), [9.0] * 169, crowded)
        )

    results = fit_point_sources(
        spark.createDataFrame(rows, STAMPS_SCHEMA),
        make_gaussian_models(spark, {1: 1.3}),
    )

    results = results.orderBy("source_id").toPandas()
    assert len(results) == n_sources and set(results.kind) == {"star"}
    for pulls in (
        (results.psf_flux - 2000) / results.psf_flux_err,
        results.spread / results.spread_err,
    ):
        assert (pulls.mean(), pulls.std()) == pytest.approx((0, 1), abs=0.1)
    assert results.misfit.mean() == pytest.approx(126 / 130, abs=0.02)
    assert results.sky.mean() == pytest.approx(-2, abs=0.05)
    np.testing.assert_allclose(results[["x", "y"]], 20 + offsets, atol=0.06)


def test_classifies_stars_galaxies_and_cosmic_rays(spark, output):
    image = field(widening)
    mask = np.zeros(SHAPE, int)
    kinds = np.full(len(STAR_POSITIONS), "star", object)
    kinds[3::11], kinds[7::23], kinds[50] = "extended", "sharp", "obscured"
    # Replace some stars with galaxies or cosmic rays, and mask one as saturated.
    for (x, y), (column, row), kind in zip(
        STAR_POSITIONS, STAR_POSITIONS.round().astype(int), kinds
    ):
        if kind == "obscured":
            mask[row - 1 : row + 2, column - 1 : column + 3] = SAT
        elif kind != "star":
            image[row - 7 : row + 8, column - 7 : column + 8] = 0
            is_extended = kind == "extended"
            image += make_star_field(SHAPE, [(x, y, 300)], 1.9) * is_extended
            image[row, column] += 900 * (not is_extended)
    uploads = [
        make_exposure_upload(1, 1, 1, image, mask=mask.ravel().tolist()),
        make_exposure_upload(2, 1, 2, image[:20, :20]),
        make_exposure_upload(3, 1, 3, image[:20, :20], image=None),
    ]

    photometry_df = fit_sources(
        make_raw_df(spark, "rich_exposures", uploads * 2), output
    )

    assert rows_of(photometry_df.where("ccd > 1"), "ccd", "kind", "psf_flux") == [
        (2, "no_model", None)
    ]
    assert sorted(
        row.kind for row in photometry_df.where("ccd = 1").collect()
    ) == sorted(kinds)
    for row in photometry_df.where("x IS NOT NULL").collect():
        distances = np.hypot(*(STAR_POSITIONS - (row.x, row.y)).T)
        assert row.kind == kinds[distances.argmin()]
        if row.kind == "star":
            assert distances.min() < 0.05 and row.psf_flux == pytest.approx(
                FLUX, rel=0.03
            )


def test_psf_photometry_returns_one_row_per_source(spark, data_dir, duck):
    sources_sql = f"SELECT visit, ccd, source_id FROM ({EXPOSURE_SOURCES}) ORDER BY ALL"
    expected = duck.sql(
        f"WITH ccd_exposures AS (FROM rich_exposures) {sources_sql}"
    ).fetchall()
    photometry_df = exposures.psf_photometry(spark, data_dir)
    assert rows_of(photometry_df, *EXPOSURE, "source_id") == expected
    assert photometry_df.where(
        "(psf_flux IS NULL) != (kind IN ('obscured', 'no_model'))"
    ).isEmpty()


def test_spatially_varying_psf_with_wings_is_matched_to_uniform_gaussian(spark, output):
    image, (rows, columns) = field(winged), np.indices(SHAPE)
    uploads = [
        make_exposure_upload(1, 1, 1, image),
        make_exposure_upload(2, 1, 2, image[:20, :20]),
    ]

    (matched,) = match_exposure_psfs(
        make_raw_df(spark, "rich_exposures", uploads), output
    ).collect()

    fluxes = [
        3000 * winged(columns - x, rows - y, x, y).sum() for x, y in STAR_POSITIONS
    ]
    expected = make_star_field(
        SHAPE, [(*p, flux / (8 * np.pi)) for p, flux in zip(STAR_POSITIONS, fluxes)], 2
    )
    sky_subtracted = np.reshape(matched.image, SHAPE) - 100 - 0.1 * columns
    np.testing.assert_allclose(sky_subtracted, expected, atol=0.025 * expected.max())
    assert matched.seeing == 2 and sky_subtracted.sum() == pytest.approx(
        image.sum(), rel=0.002
    )
    report_df = spark.read.parquet(f"{output}/match_report")
    assert rows_of(report_df, "ccd", "reason") == [(1, None), (2, "no_model")]

    (refit_psf,) = exposures.star_field_psf_models(spark, output).collect()
    assert (
        refit_psf.sigma_centre,
        refit_psf.slope_x,
        refit_psf.slope_y,
    ) == pytest.approx((2, 0, 0), abs=0.1)


def test_psf_matching_handles_bad_pixels_mask_flags_and_unmatchable_psfs(
    spark, settings
):
    settings(BROADCAST_BYTES_CONF_KEY, 0)
    image = make_star_field((30, 41), [(20, 15, 4000)], 1.2)
    mask = np.zeros((30, 41), int)
    mask[:, 25], mask[4, 4] = BAD, SAT
    uploads = [
        make_exposure_upload(1, 1, 1, image, mask=mask.ravel().tolist()),
        make_exposure_upload(2, 1, 2, image),
        make_exposure_upload(3, 1, 3, image[:1, :2]),
    ]
    uploads = make_raw_df(spark, "rich_exposures", uploads)
    models_df = make_gaussian_models(spark, {1: 1.2, 2: 2.4, 3: 1.2})

    rows = match_to_model(uploads, models_df, TargetBlur(1.5)).orderBy("ccd").collect()

    assert [row.reason for row in rows] == [None, "unmatchable", None]
    assert rows[1].image == uploads.where("ccd = 2").first().image
    expected = (
        make_star_field((30, 41), [(20, 15, 4000 * 0.8**2)], 1.5)
        + 100
        + 0.1 * np.arange(41)
    )
    expected[:, 25], mask[2:7, 2:7] = np.nan, SAT
    np.testing.assert_allclose(
        np.array(rows[0].image, float), expected.ravel(), atol=40
    )
    assert rows[0].mask == mask.ravel().tolist()


def test_match_model_psf_returns_only_finite_pixels(spark, data_dir):
    pixels_df = exposures.match_model_psf(spark, data_dir)
    assert pixels_df.where(
        isnan("v") | (F.abs("v") == np.inf) | expr("variance <= 0")
    ).isEmpty()


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty_df = make_raw_df(spark, "rich_exposures", [])
    assert fit_sources(empty_df, str(tmp_path / "fits")).isEmpty()
    assert match_exposure_psfs(empty_df, str(tmp_path / "matched")).isEmpty()
