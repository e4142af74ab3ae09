"""Test sky offsets against a dense least-squares solution and against injected sky levels."""

import numpy as np
import pytest

from lumatile.model import PATCH
from lumatile.operators.sky.exposures import get_latest_exposures
from lumatile.operators.sky.patches import stitch_patches
from lumatile.operators.sky.sky_matching import SkySolverConfig, match_sky_levels
from lumatile.operators.sky.warping import patches_to_cells, warp
from lumatile.operators.staging import BROADCAST_BYTES_CONF_KEY, checkpoint
from lumatile.plans import sky
from lumatile.queries import exposures
from lumatile.queries.exposures_sql import (
    MOSAIC_COADD,
    SENSORS,
    WARP_EXPOSURES,
    mosaics,
)
from lumatile.queries.inputs import SKY_MAP
from lumatile.queries.inputs_sql import IS_CLEAN_PIXEL, IS_INNER_PIXEL
from tests.support.compare import assert_same_rows, rows_of
from tests.support.phantoms import make_exposure_upload, make_raw_df, make_wcs

# (position, sky level) of each exposure, grouped by connected component: a deep field with a chain
# of overlapping exposures, an overlapping pair, and an isolated exposure.
INJECTED_SOURCES = [
    [((49000.3 + 2 * i, 49000.6 + 3 * i), 100 + 7 * i) for i in range(4)]
    + [((49020.5 + 14 * i, 49005.2), 30 * i) for i in range(2)],
    [((30000.4, 30000.4), 5e6), ((30008.4, 30009.4), -3e6)],
    [((20000.4, 20000.4), 55)],
]


@pytest.fixture(scope="module")
def warps(spark):
    uploads = []
    for visit, group in enumerate(INJECTED_SOURCES):
        for ccd, (position, level) in enumerate(group):
            gain = 2.0 ** (ccd % 3)
            overrides = {"image": [level * gain] * 400, "flux_mag0": 6e10 * gain}
            overrides["wcs"] = make_wcs(*position)
            uploads.append(
                make_exposure_upload(
                    len(uploads), visit, ccd, np.zeros((20, 20)), **overrides
                )
            )
    return checkpoint(
        warp(make_raw_df(spark, "ccd_exposures", uploads), SKY_MAP).coalesce(2)
    )


@pytest.fixture(scope="module")
def dense_solution(duck) -> list[tuple]:
    samples = duck.sql(f"""
        SELECT visit, ccd, dense_rank() OVER (ORDER BY px, py, x, y) - 1, v * 6e10 / flux_mag0
        FROM (FROM ({WARP_EXPOSURES}) WHERE {IS_CLEAN_PIXEL} AND {IS_INNER_PIXEL}) JOIN ({SENSORS}) USING (visit, ccd)
    """)
    visit, ccd, pixel, flux = map(np.array, zip(*samples.fetchall()))
    keys, exposure = np.unique(
        np.column_stack([visit, ccd]), axis=0, return_inverse=True
    )
    coverage = np.zeros((len(keys), pixel.max() + 1))
    depth = np.bincount(pixel)
    coverage[exposure, pixel] = 1
    normal_matrix = np.diag(coverage.sum(axis=1)) - coverage / depth @ coverage.T
    residual_sums = np.bincount(
        exposure, flux - (np.bincount(pixel, flux) / depth)[pixel]
    )
    offsets = np.linalg.pinv(normal_matrix, 1e-10) @ residual_sums
    reachability = np.linalg.matrix_power(coverage @ coverage.T > 0, len(keys))
    columns = (
        keys.tolist(),
        keys[reachability.argmax(axis=1)].tolist(),
        coverage @ (depth > 1),
        offsets,
    )
    assert np.abs(offsets).max() > 0.01
    return [
        (*key, *root_key, int(n_shared), offset)
        for key, root_key, n_shared, offset in zip(*columns)
    ]


def test_sky_offsets_match_dense_solution(spark, data_dir, dense_solution):
    assert_same_rows(exposures.match_sky_levels(spark, data_dir), dense_solution, 1e-5)


def test_coadd_matches_reference_built_with_dense_offsets(
    spark, data_dir, duck, dense_solution
):
    values_sql = ", ".join(
        f"({visit}, {ccd}, {offset:.17e})" for visit, ccd, *_, offset in dense_solution
    )
    corrected_sql = f"""
        SELECT w.* REPLACE (v - level * flux_mag0 / 6e10 AS v)
        FROM ({WARP_EXPOSURES}) w JOIN ({SENSORS}) USING (visit, ccd)
        JOIN (VALUES {values_sql}) AS levels(visit, ccd, level) USING (visit, ccd)
    """
    expected = duck.sql(
        f"WITH overlaid AS MATERIALIZED ({mosaics(corrected_sql)}) {MOSAIC_COADD}"
    )
    actual = exposures.level_matched_coadd(spark, data_dir)
    assert_same_rows(actual, expected.to_arrow_table(), 1e-4)


def test_sky_matching_preserves_extended_galaxy_without_seams(spark, output, settings):
    def galaxy_profile(x, y):
        return 40 * np.exp(-((x - 49030) ** 2 + (y - 49020) ** 2) / (2 * 15**2))

    uploads, (rows, columns) = [], 0.97 * np.indices((40, 32))
    for visit in range(4):
        x, y, gain = 49000.3 + 11 * visit, 49000.6 + visit, 1 + visit / 2
        image = (galaxy_profile(x + columns, y + rows) + 100 + 60 * visit) * gain
        overrides = {
            "image": image.ravel().tolist(),
            "flux_mag0": 6e10 * gain,
            "wcs": make_wcs(x, y),
        }
        uploads.append(
            make_exposure_upload(visit, visit, 1, np.zeros(image.shape), **overrides)
        )
    uploads = make_raw_df(spark, "ccd_exposures", uploads)
    coadd_settings = sky.Settings(SKY_MAP)
    settings(BROADCAST_BYTES_CONF_KEY, 0)

    def compute_residuals(coadd) -> np.ndarray:
        pixels = stitch_patches(patches_to_cells(coadd, PATCH), SKY_MAP)
        x, y, v = np.transpose(rows_of(pixels, "grid_x", "grid_y", "v"))
        return v - galaxy_profile(x, y)

    assert compute_residuals(
        sky.build_sky_matched_coadd(uploads, output, coadd_settings)
    ) == pytest.approx(190, abs=0.1)
    calibrated = sky.build_calibrated_tiles(
        get_latest_exposures(uploads), coadd_settings
    )
    assert (
        np.ptp(
            compute_residuals(
                sky.build_coadd_tiles(
                    sky.build_mosaic_tiles(calibrated, coadd_settings), coadd_settings
                )
            )
        )
        > 20
    )


@pytest.mark.parametrize(
    "solver",
    [SkySolverConfig(side=7), SkySolverConfig(direct_size=1, fan_in=3)],
    ids=["direct", "iterated"],
)
def test_injected_sky_levels_are_recovered(warps, solver):
    expected = [
        (visit, ccd, visit, 0, level - np.mean([level for _, level in group]))
        for visit, group in enumerate(INJECTED_SOURCES)
        for ccd, (_, level) in enumerate(group)
    ]
    assert_same_rows(
        match_sky_levels(warps, SKY_MAP, solver=solver).drop("n_shared"), expected, 1e-6
    )


def test_empty_input_returns_no_offsets(warps):
    assert match_sky_levels(warps.limit(0), SKY_MAP).isEmpty()
