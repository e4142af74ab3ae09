"""Tests for connected components, footprints and deblending, including sources that span many tiles."""

import numpy as np
import pytest

from lumatile.model import SMALL_PATCHES as SKY
from lumatile.operators.components import connected_components
from lumatile.operators.sky import deblending
from lumatile.operators.sky.calibration import (
    calibrate,
    exposure_sources,
    build_source_catalog,
)
from lumatile.operators.sky.deblending import deblend
from lumatile.operators.sky.detection import (
    DetectionConfig,
    detect_footprints,
    measure_sky_sources,
)
from lumatile.operators.sky.psf import coadd_psf, fit_psf_model, select_stars
from tests.support.compare import assert_same_rows, rows_of
from tests.support.phantoms import make_exposure_upload, make_raw_df, make_star_field

UNSMOOTHED_DETECTOR = DetectionConfig(threshold=0.5, radius=0)


def find_component_roots(edges: list[tuple[int, int]]) -> dict[int, int]:
    parent = {node: node for edge in edges for node in edge}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def make_sky_pixels_df(spark, image: np.ndarray):
    rows = [
        (x, y, float(v), 1.0) for (y, x), v in np.ndenumerate(image) if not np.isnan(v)
    ]
    return spark.createDataFrame(
        rows, "grid_x int, grid_y int, v double, variance double"
    )


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [(4, 4), (2, 1), (1, 2)],
        [(i, i + 1) for i in range(100)],
        [(1000, i) for i in range(300)],
        np.random.default_rng(0).integers(0, 400, (220, 2)).tolist(),
    ],
    ids=["empty", "loops", "chain", "hub", "random"],
)
def test_connected_components(spark, edges):
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).table
    assert rows_of(components_df) == sorted(
        (n, root) for n, root in find_component_roots(edges).items() if n != root
    )


@pytest.mark.parametrize("side", [5, 256])
def test_irregular_footprint_gets_single_source_id(spark, side):
    mask = np.random.default_rng(1).random((40, 45)) < 0.42
    pixel_ids = {SKY.size * y + x for y, x in np.argwhere(mask).tolist()}
    offsets = [SKY.size * dy + dx for dy in (0, 1) for dx in (-1, 0, 1)]
    roots = find_component_roots(
        [
            (n, n + offset)
            for n in pixel_ids
            for offset in offsets
            if n + offset in pixel_ids
        ]
    )

    footprints_df = detect_footprints(
        make_sky_pixels_df(spark, mask), SKY, UNSMOOTHED_DETECTOR, side
    )

    expected = [(n % SKY.size, n // SKY.size, root) for n, root in roots.items()]
    assert_same_rows(footprints_df.select("grid_x", "grid_y", "source_id"), expected)


def test_smoothing_and_peaks_are_independent_of_tile_size(spark):
    image = np.random.default_rng(2).normal(1, 4, (30, 30))
    pixels_df = make_sky_pixels_df(spark, np.where(image < -3, np.nan, image))
    assert_same_rows(
        detect_footprints(pixels_df, SKY, side=7), detect_footprints(pixels_df, SKY), 0
    )


def test_plateau_has_single_peak(spark):
    footprints_df = detect_footprints(
        make_sky_pixels_df(spark, np.ones((4, 6))), SKY, UNSMOOTHED_DETECTOR, side=3
    )
    assert rows_of(deblend(footprints_df, SKY)) == [(0, 0, 1, 24, 24.0)]


def test_source_without_positive_flux_has_no_centroid(spark):
    footprints_df = make_sky_pixels_df(spark, -np.ones((1, 2))).selectExpr(
        "*", "0L AS source_id"
    )
    (source,) = measure_sky_sources(footprints_df, SKY).collect()
    assert (source.area, source.flux, source.peak, source.cx, source.mxy) == (
        2,
        -2,
        -1,
        None,
        None,
    )


@pytest.mark.parametrize("few_peaks", [2, 1000])
def test_crowded_source_pixels_are_assigned_to_nearest_peak(spark, few_peaks):
    y, x = (axis.ravel() + 1000 for axis in np.indices((70, 150)))
    source_ids = np.where(y == 1030, 7, 1)
    is_peak = (np.random.default_rng(3).random(x.size) < 0.05) & (x < 1040) | (
        x + y == 2170
    )
    rows = zip(
        source_ids.tolist(), x.tolist(), y.tolist(), is_peak.tolist(), strict=True
    )
    pixels_df = spark.createDataFrame(
        rows, "source_id long, grid_x int, grid_y int, is_peak boolean"
    )

    children_df = deblend(pixels_df.selectExpr("*", "0.5D AS v"), SKY, few_peaks)

    distances = (x[:, None] - x[is_peak]) ** 2 + (y[:, None] - y[is_peak]) ** 2
    nearest = np.where(
        source_ids[:, None] == source_ids[is_peak], distances, np.inf
    ).argmin(axis=1)
    expected = [
        (
            SKY.size * y[i] + x[i],
            source_ids[i],
            (source_ids[is_peak] == source_ids[i]).sum(),
            area,
            area / 2,
        )
        for i, area in zip(np.flatnonzero(is_peak), np.bincount(nearest), strict=True)
    ]
    assert_same_rows(children_df, expected)


def test_candidate_pruning_preserves_nearest_peak(monkeypatch):
    monkeypatch.setattr(deblending, "MAX_DISTANCES", 20)
    pixels = np.argwhere(np.ones((30, 41)))
    peaks = pixels[np.random.default_rng(5).random(len(pixels)) < 0.03]
    expected = ((pixels[:, None] - peaks) ** 2).sum(axis=2).argmin(axis=1)
    np.testing.assert_array_equal(
        deblending.find_nearest_peaks(pixels, peaks), expected
    )


@pytest.mark.parametrize(
    ("split", "expected"),
    [
        (True, [(20, 40, 2), (25, 40, 2), (50, 12, 1)]),
        (False, [(22.5, 40, 1), (50, 12, 1)]),
    ],
)
def test_calibration_detects_only_injected_stars(spark, split, expected):
    stars = make_star_field((64, 64), [(20, 40, 500), (25, 40, 500), (50, 12, 900)])
    exposures_df = make_raw_df(
        spark, "ccd_exposures", [make_exposure_upload(1, 1, 1, stars)]
    )
    catalog_df = build_source_catalog(calibrate(exposures_df, deblend=split, side=16))
    np.testing.assert_allclose(
        rows_of(catalog_df, "cx", "cy", "n_children"), expected, atol=0.1
    )
    assert (catalog_df.first().psf_sigma == pytest.approx(1.1, abs=0.05)) == split


def test_detection_uses_per_patch_psf(spark):
    sharp = make_star_field((40, 60), [(9, 10, 60)], 0.8)
    wide = make_star_field((40, 60), [(30, 9, 12)], 1.6)
    image = sharp + wide + np.random.default_rng(6).normal(size=sharp.shape)
    seeing = [(0, 0, 1.0, 0.8), (1, 0, 1.0, 1.6), (70, 70, 1.0, 1.0)]
    schema = "px int, py int, weight double, seeing double"
    kernels_df = coadd_psf(spark.createDataFrame(seeing, schema))

    single_tile_df, tiled_df = (
        detect_footprints(
            make_sky_pixels_df(spark, image),
            SKY,
            DetectionConfig(radius=4),
            side,
            kernels_df,
        )
        for side in (256, 7)
    )

    assert_same_rows(tiled_df, single_tile_df)
    measurements = rows_of(
        measure_sky_sources(single_tile_df, SKY), "px", "psf_flux", "psf_flux_err"
    )
    for (_, flux, error), star in zip(measurements, (sharp, wide), strict=True):
        assert flux == pytest.approx(star.sum(), abs=3 * error)


def test_psf_model_matches_ridge_fit_and_leave_one_out_error(spark):
    rng = np.random.default_rng(4)
    positions = rng.uniform(-1, 1, (60, 2))
    sigma = 1.2 + positions @ [0.2, -0.1] + rng.normal(0, 0.01, 60)
    measurements = np.column_stack(
        [positions * [50, 100] + [49.5, 99.5], sigma]
    ).tolist()
    rows = [(1, 1, 100, 200, *star) for star in measurements] + [
        (2, 1, 9, 9, 1.0, 2.0, 1.5)
    ]
    schema = (
        "visit long, ccd int, width int, height int, cx double, cy double, sigma double"
    )

    multi_star_model, single_star_model = rows_of(
        fit_psf_model(spark.createDataFrame(rows, schema))
    )

    design = np.column_stack([np.ones(60), positions])

    def fit_ridge(subset):
        regularized_gram = design[subset].T @ design[subset] + np.diag([0, 0.5, 0.5])
        return np.linalg.solve(regularized_gram, sigma[subset] @ design[subset])

    holdout_residuals = [
        sigma[i] - design[i] @ fit_ridge(np.arange(60) != i) for i in range(60)
    ]
    assert multi_star_model[3:6] == pytest.approx(fit_ridge(slice(None)))
    assert multi_star_model[3:6] == pytest.approx([1.2, 0.2, -0.1], abs=0.015)
    assert multi_star_model[7] == pytest.approx(
        np.sqrt(np.mean(np.square(holdout_residuals)))
    )
    assert single_star_model == (2, 1, 1, 1.5, 0, 0, 0, None)


def test_select_stars_recovers_faint_star_width_and_rejects_non_stars(spark):
    stars = make_star_field((64, 64), [(10, 10, 3000), (30.4, 12.2, 25)], sigma=1.4)
    blend = make_star_field((64, 64), [(20, 40, 500), (24, 40, 500)], sigma=1.4)
    cosmic_ray = make_star_field((64, 64), [(50, 50, 5000)], sigma=0.2)
    image = stars + blend + cosmic_ray
    upload = make_exposure_upload(1, 1, 1, image, image=image.ravel().tolist())

    selected_df = select_stars(
        exposure_sources(make_raw_df(spark, "ccd_exposures", [upload]))
    )

    np.testing.assert_allclose(
        rows_of(selected_df, "cx", "sigma"), [(10, 1.4), (30.4, 1.4)], atol=0.06
    )


def test_connected_components_plan_size_estimate_stays_bounded(spark):
    components_df = connected_components(
        spark.range(16).selectExpr("id", "id + 1")
    ).table
    assert sorted(map(tuple, components_df.collect())) == [
        (node, 0) for node in range(1, 17)
    ]
    assert (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 1 << 20
    )
