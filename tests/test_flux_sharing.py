"""Tests for apportioning flux among peaks, checked against a dense fit of each full source."""

from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from lumatile.operators.sky.detection import detect_footprints
from lumatile.operators.sky.flux_sharing import solve_nnls, apportion_flux
from lumatile.queries import stacking
from lumatile.queries.inputs import SKY_MAP
from lumatile.queries.stacking_sql import (
    COADD_PSF,
    WEIGHTED_COADD,
    deblend_sql,
    sky_footprints_sql,
)
from tests.support.compare import assert_same_rows, rows_of
from tests.support.phantoms import make_star_field

PIXELS_SCHEMA = (
    "source_id long, grid_x int, grid_y int, v double, variance double, is_peak boolean"
)


def kernels(spark, second_moment: float):
    """Build a PSF kernel DataFrame for patch (0, 0) with the given second moment."""
    return spark.sql(
        f"SELECT 0 AS px, 0 AS py, 1 AS dx, 0 AS dy, {second_moment}D AS kernel_v"
    )


def reference_share_flux(pixels: list[tuple], second_moment: float) -> list[tuple]:
    """Return the deblended children of one source, fitting amplitudes by coordinate descent."""
    ids, x, y, v, variance, is_peak = map(
        np.array, zip(*sorted(pixels, key=lambda p: p[2:0:-1]))
    )
    distances = (x[:, None] - x[is_peak]) ** 2 + (y[:, None] - y[is_peak]) ** 2
    templates = np.exp(-distances / (2 * second_moment))
    gram = templates.T / variance @ templates
    rhs = v / variance @ templates
    amplitudes = np.zeros(len(gram))
    for i in list(range(len(gram))) * 500:
        amplitudes[i] = max(
            amplitudes[i] + (rhs[i] - gram[i] @ amplitudes) / gram[i, i], 0
        )
    totals = (templates @ amplitudes)[:, None]
    nearest = np.eye(len(gram))[distances.argmin(axis=1)]
    fractions = np.where(
        totals < 1e-100, nearest, templates * amplitudes / np.maximum(totals, 1e-100)
    )
    child_columns = (
        (SKY_MAP.size * y + x)[is_peak].tolist(),
        v @ fractions,
        np.sqrt(variance @ fractions**2),
    )
    return [
        (child_id, int(ids[0]), len(gram), flux, error)
        for child_id, flux, error in zip(*child_columns)
    ]


def test_query_matches_dense_fit_per_source(spark, data_dir, duck):
    moments = duck.sql(
        f"SELECT px, py, sum(kernel_v * dx * dx) FROM ({COADD_PSF}) GROUP BY ALL"
    )
    moments = {(px, py): moment for px, py, moment in moments.fetchall()}
    rows = duck.sql(f"""SELECT source_id, x, y, v, variance, number = child_id
                        FROM ({deblend_sql(sky_footprints_sql(WEIGHTED_COADD), "width")})
                        ORDER BY source_id, v DESC, number""")
    expected = []
    for _, (*pixels,) in groupby(rows.fetchall(), lambda row: row[0]):
        expected += reference_share_flux(
            pixels, moments.get((pixels[0][1] // 20, pixels[0][2] // 20)) or 1
        )
    assert max(row[2] for row in expected) > 1
    assert_same_rows(stacking.deblend_shared_flux(spark, data_dir), expected, 1e-6)


def test_recovers_flux_of_faint_star_blended_with_bright_star(spark):
    image = make_star_field((20, 20), [(7, 9, 2000), (12, 10, 200)], 1.1)
    (y, x), v = np.indices(image.shape, np.int32).reshape(2, -1), image.ravel()
    pixels = pa.table({"grid_x": x, "grid_y": y, "v": v, "variance": np.ones(v.size)})
    footprints_df = detect_footprints(
        spark.createDataFrame(pixels), SKY_MAP
    ).checkpoint()

    (_, n_children, bright_flux), (_, _, faint_flux) = rows_of(
        apportion_flux(footprints_df, kernels(spark, 1.21), SKY_MAP),
        "child_id",
        "n_children",
        "flux",
    )

    assert n_children == 2 and bright_flux + faint_flux == pytest.approx(
        footprints_df.groupBy().sum("v").first()[0]
    )
    assert (bright_flux, faint_flux) == pytest.approx(
        2 * np.pi * 1.21 * np.array([2000, 200]), rel=0.02
    )


def test_source_partitioned_into_cells_matches_dense_fit(spark):
    rng = np.random.default_rng(4)
    peak_positions = [
        (x + rng.integers(2), y + rng.integers(2))
        for x in range(2, 80, 4)
        for y in (2, 6)
    ]
    peak_positions += [(2 + rng.integers(2), y) for y in range(10, 45, 4)]
    heights = rng.choice([-30, 40, 900], len(peak_positions))
    image = make_star_field(
        (46, 130), [(*p, h) for p, h in zip(peak_positions, heights)], 1.0
    )
    image += rng.normal(size=image.shape)
    # An L-shaped footprint of peaks, plus a long peak-free tail that extends beyond every template.
    pixels = [
        (0, x, y, float(v), 1 + x / 50, (x, y) in peak_positions)
        for (y, x), v in np.ndenumerate(image)
        if x < 6 or y < (10 if x < 82 else 1)
    ]
    footprints_df = spark.createDataFrame(pixels, PIXELS_SCHEMA)
    for max_dense_entries in (1 << 20, 0):
        result_df = apportion_flux(
            footprints_df, kernels(spark, 0), SKY_MAP, max_dense_entries
        )
        assert_same_rows(result_df, reference_share_flux(pixels, 1), 1e-5)


def test_source_without_positive_flux_falls_back_to_nearest_peak(spark):
    pixels = [(0, x, 0, -1.0, 4.0, x in (0, 4)) for x in range(5)] + [
        (9, 9, 0, 7.0, 9.0, True)
    ]
    footprints_df = spark.createDataFrame(pixels, PIXELS_SCHEMA)
    expected = [(0, 0, 2, -3, np.sqrt(12)), (4, 0, 2, -2, np.sqrt(8)), (9, 9, 1, 7, 3)]
    assert_same_rows(
        apportion_flux(footprints_df, kernels(spark, 2), SKY_MAP), expected
    )
    assert apportion_flux(footprints_df.limit(0), kernels(spark, 2), SKY_MAP).isEmpty()


@pytest.mark.parametrize("seed", range(20))
def test_nnls_converges_to_constrained_minimum(seed):
    rng = np.random.default_rng(seed)
    templates = np.exp(
        -((np.arange(90)[:, None] - np.arange(0, 90, 2)) ** 2) / (1 + 0.65 * seed)
    )
    gram = templates.T @ templates
    rhs = rng.normal(seed % 3, 3, 90) @ templates
    amplitudes = solve_nnls(gram, rhs)
    gradient = gram @ amplitudes - rhs
    assert (
        amplitudes.min() >= 0
        and gradient.min() > -1e-8
        and abs(gradient @ amplitudes) < 1e-8
    )
