"""Test sky jobs on injected sources: PSF-matched photometry, bands, light curves and restarts."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from lumatile.model import SMALL_PATCHES, SkyMap
from lumatile.operators.sky import coadd
from lumatile.operators.sky.detection import DetectionConfig, detect_footprints
from lumatile.operators.sky.patches import stitch_patches
from lumatile.operators.sky.photometry import compute_light_curves
from lumatile.operators.sky.sensor_psf import measure_coadd_psf_size
from lumatile.plans import sky
from lumatile.plans.survey import SurveyStore
from lumatile.sources.fits import write_exposures
from tests.support.compare import assert_same_rows, get_file_mtimes, rows_of
from tests.support.file_formats import decode_fits
from tests.support.phantoms import (
    make_exposure_upload,
    make_raw_df,
    make_star_field,
    make_warp_header,
    make_warp_rows,
    make_wcs,
)

PSF_MATCHED_SETTINGS = sky.Settings(
    SkyMap(patch_size=100, border=1), psf_target=1.5, kernel="lanczos"
)
BASE_SETTINGS = sky.Settings(SMALL_PATCHES)


def make_dithered_exposures(spark, side: int, stars: list[tuple], **overrides):
    """Create four dithered exposures of one field, with a narrow PSF and exact variance planes."""
    uploads = []
    for visit in range(4):
        shift = 0.23 * visit
        field = make_star_field(
            (side, side), [(x - shift / 0.97, y, peak) for x, y, peak in stars], 1.0
        )
        defaults = {
            "wcs": make_wcs(49000 + shift, 49000.4),
            "variance": [4] * side**2,
            "seeing": 1,
        }
        uploads.append(
            make_exposure_upload(visit, visit, 1, field, **defaults | overrides)
        )
    return make_raw_df(spark, "ccd_exposures", uploads)


def test_psf_matched_noise_yields_no_false_detections(spark, output):
    assert (
        sky.build_catalog_from_tables(
            make_dithered_exposures(spark, 128, []), output, PSF_MATCHED_SETTINGS
        ).count()
        == 0
    )


@pytest.mark.parametrize("seeing", [1.0, None], ids=["reported blur", "measured blur"])
def test_psf_matched_stars_are_detected_once_with_expected_errors_and_width(
    spark, output, seeing
):
    coords = np.arange(16, 370, 32)
    stars = [(x, y, 150) for x in coords for y in coords]
    catalog = sky.build_catalog_from_tables(
        make_dithered_exposures(spark, 384, stars, seeing=seeing),
        output,
        PSF_MATCHED_SETTINGS,
    )

    catalog = catalog.toPandas()
    pixel_coords = np.round((catalog[["cx", "cy"]] - [49000, 49000.4]) / 0.97).astype(
        int
    )
    assert sorted(map(tuple, pixel_coords.to_numpy())) == [star[:2] for star in stars]
    assert catalog.flux.std() == pytest.approx(catalog.flux_err.mean(), rel=0.3)
    assert np.sqrt((catalog.mxx + catalog.myy) / 2).mean() == pytest.approx(
        0.97 * 1.5, rel=0.04
    )


def test_bands_are_coadded_separately_and_recorded_in_fits_headers(spark, output):
    stars = {"g": (10, 12, 300), "r": (22, 25, 300)}
    sensors = [(1, 1, " G"), (1, 2, "r"), (2, 1, "g"), (3, 1, " "), (4, 1, None)]
    uploads = [
        make_exposure_upload(
            i,
            visit,
            ccd,
            make_star_field((36, 36), [stars["gr"[band == "r"]]]),
            band=band,
        )
        for i, (visit, ccd, band) in enumerate(sensors)
    ]
    settings = replace(BASE_SETTINGS, kernel="lanczos")

    coadds = sky.build_coadds_by_band(
        make_raw_df(spark, "ccd_exposures", uploads), output, settings
    )

    for band, (x, y, _) in stars.items():
        sources = sky.detect_coadd_sources(coadds.where(coadds.band == band), settings)
        expected = [(49000.3 + 0.97 * x, 49000.6 + 0.97 * y)]
        np.testing.assert_allclose(rows_of(sources, "cx", "cy"), expected, atol=0.05)
        header, _ = decode_fits(
            Path(output, "coadds", band, "2450_2450.fits").read_bytes()
        )
        assert (header["FILTER"], header["FLUXMAG0"]) == (band, 6e10)
    mosaics = spark.read.parquet(f"{output}/mosaics")
    assert set(rows_of(mosaics, "visit", "band")) == {(1, "g"), (1, "r"), (2, "g")}
    rejected = spark.read.parquet(f"{output}/calibrated/outcome=rejected")
    assert rows_of(rejected, "visit", "reason") == [(3, "no_band"), (4, "no_band")]


def test_single_band_detection_is_measured_in_all_bands_and_files_preserve_band(
    spark, tmp_path, output
):
    stars_by_band = {
        "G": [(10, 12, 300), (25, 25, 100)],
        "r": [(10, 12, 600)],
        None: [],
    }
    uploads = [
        make_exposure_upload(
            visit, visit, 1, make_star_field((36, 36), stars), band=band
        )
        for visit, (band, stars) in enumerate(stars_by_band.items())
    ]
    write_exposures(
        make_raw_df(spark, "rich_exposures", uploads),
        archive := str(tmp_path / "archive"),
    )

    catalog = sky.build_multiband_catalog(spark, archive, output, BASE_SETTINGS)

    rows = rows_of(catalog, "source_id", "band", "detected", "flux", "flux_err")
    assert [row[1:3] for row in rows] == [
        ("g", True),
        ("r", True),
        ("g", True),
        ("r", False),
    ]
    assert rows[1][3] == pytest.approx(2 * rows[0][3], rel=0.03)
    assert abs(rows[3][3]) < 3 * rows[3][4]
    assert rows_of(spark.read.parquet(f"{output}/rejected_exposures")) == [
        (2, 1, "no_band")
    ]
    for visit, band in enumerate("gr"):
        for folder in (
            f"calibrated/sky/{visit:07d}",
            f"warps/{band}",
            f"coadds/{band}",
        ):
            files = Path(output, folder).rglob("*.fits")
            assert {decode_fits(path.read_bytes())[0]["FILTER"] for path in files} == {
                band
            }


def test_coadd_psf_changes_at_sensor_boundary(spark, output):
    sharp_field = make_star_field((20, 20), [(4, 9, 900), (15, 9, 900)], 1.0)
    blurred_field = make_star_field((20, 10), [(4, 9, 900)], 1.4)
    uploads = [
        make_exposure_upload(visit, visit, 1, field)
        for visit, field in enumerate([sharp_field, blurred_field])
    ]
    settings = replace(BASE_SETTINGS, tile_side=8)

    source_psfs = sky.compute_source_psfs(
        make_raw_df(spark, "ccd_exposures", uploads), output, settings
    )

    measured_sigmas = (
        spark.read.parquet(f"{output}/calibrated").select("psf_sigma").distinct()
    )
    widths = 0.97 * np.ravel(rows_of(measured_sigmas))
    sensors = spark.read.parquet(f"{output}/coadd_sensors")
    _, weights = zip(*sorted(set(rows_of(sensors, "visit", "weight"))))
    expected = [(2, np.sqrt(np.average(widths**2, weights=weights))), (1, widths[0])]
    actual = rows_of(source_psfs, "grid_x", "n_inputs", "blur_sigma")
    np.testing.assert_allclose(np.array(actual)[:, 1:], expected, rtol=0.01)
    positions = spark.sql(
        "SELECT explode(array(49002, 49018, 49030)) AS grid_x, 49015 AS grid_y"
    )
    sampled_psfs = measure_coadd_psf_size(sensors, positions, SMALL_PATCHES, 8)
    assert rows_of(sampled_psfs, "grid_x", "n_inputs") == [
        (49002, 2),
        (49018, 1),
        (49030, 0),
    ]


def test_light_curve_tracks_flux_and_ignores_missing_pixels(spark):
    star = make_star_field((22, 22), [(10, 10, 100)])
    images = [
        star,
        3 * star,
        0 * star,
        np.where(np.arange(22) < 10, star * 4 / 3, np.nan),
    ]
    rows = [
        row
        for visit, image in enumerate(images)
        for row in make_warp_rows(visit, 5, 5, image)
    ]
    pixels = make_raw_df(spark, "warp_pixels", rows)
    headers = make_raw_df(
        spark, "warp_headers", [make_warp_header(visit, 5, 5) for visit in range(4)]
    )
    warps = coadd.select_contributing_warps(pixels, headers)
    coadd_pixels = stitch_patches(
        coadd.compute_weighted_coadd(pixels, warps), SMALL_PATCHES
    )

    light_curve = compute_light_curves(
        detect_footprints(coadd_pixels, SMALL_PATCHES), pixels, warps, SMALL_PATCHES
    )

    ratios = [
        flux / coadd_flux
        for _, flux, coadd_flux in rows_of(light_curve, "visit", "flux", "coadd_flux")
    ]
    assert ratios == pytest.approx([0.75, 2.25, 0, 1], abs=1e-6)


def test_survey_recomputes_only_missing_corrupt_or_stale_outputs(spark, output):
    def make_uploads(visit_3_peak: float):
        visit_specs = [(1, 49000.3, 400), (2, 49001.1, 400), (3, 50000.3, visit_3_peak)]
        rows = [
            make_exposure_upload(
                v,
                v,
                1,
                make_star_field((30, 30), [(9, 9, peak)]),
                wcs=make_wcs(x, 49000.6),
            )
            for v, x, peak in visit_specs
        ]
        invalid_row = make_exposure_upload(9, 9, 1, np.ones((2, 2)), wcs=None)
        return make_raw_df(spark, "ccd_exposures", [*rows, invalid_row])

    def run_and_verify(uploads, settings=BASE_SETTINGS):
        survey = SurveyStore(spark, output, settings).run(uploads)
        expected = sky.build_catalog_from_tables(uploads, f"{output}-fresh", settings)
        assert_same_rows(survey.sources.rows, expected)
        stages = survey.calibrated, survey.patch_list, survey.mosaics
        computed_visits = [
            {row.visit for row in stage.index.collect() if not row.reused}
            for stage in stages
        ]
        return survey, computed_visits

    store = SurveyStore(spark, output, BASE_SETTINGS)
    initial_uploads = make_uploads(400)
    partial_calibration = store.calibrate(initial_uploads.where("visit < 3"))
    store.mosaic(
        partial_calibration,
        store.list_patches(partial_calibration).rows.where("visit = 1"),
    )
    survey, computed_visits = run_and_verify(initial_uploads)
    assert computed_visits == [{3, 9}, {3, 9}, {2, 3}]
    assert rows_of(survey.calibrated.rows.where("reason IS NOT NULL"), "reason") == [
        ("bad_wcs",)
    ]

    original_mtimes = get_file_mtimes(output)
    store.run(initial_uploads)
    assert get_file_mtimes(output) == original_mtimes

    for path in Path(output, "mosaics/rows/run=0").glob("*.parquet"):
        path.write_bytes(path.read_bytes()[:100])
    survey, computed_visits = run_and_verify(make_uploads(900))
    assert computed_visits == [{3}, {3}, {1, 3}]
    assert all(row.reused == (row.px < 2480) for row in survey.coadds.index.collect())

    _, computed_visits = run_and_verify(
        make_uploads(900), replace(BASE_SETTINGS, kernel="lanczos")
    )
    assert computed_visits == [set(), set(), {1, 2, 3}]
    _, computed_visits = run_and_verify(
        initial_uploads, replace(BASE_SETTINGS, detector=DetectionConfig(threshold=20))
    )
    assert computed_visits[0] == {1, 2, 3, 9}
