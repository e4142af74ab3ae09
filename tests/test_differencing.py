"""Tests for difference imaging against a brute-force reference and on synthetic star fields."""

from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, posexplode

from lumatile.model import WARP_KEYS
from lumatile.operators import staging
from lumatile.operators.sky import differencing
from lumatile.operators.sky.coadd import select_contributing_warps
from lumatile.operators.sky.differencing import (
    difference_images,
    explode_difference_pixels,
)
from lumatile.plans.coadds import subtract_templates
from lumatile.queries import stacking
from lumatile.queries.inputs import SKY_MAP
from lumatile.queries.inputs_sql import (
    IS_CLEAN_PIXEL,
    IS_INNER_PIXEL,
    WARP_PIXELS,
    offsets,
)
from lumatile.queries.stacking_sql import CONTRIBUTING_WARPS
from tests.support.compare import assert_same_rows, get_executed_plan, rows_of
from tests.support.phantoms import (
    make_raw_df,
    make_star_field,
    make_warp_header,
    make_warp_rows,
)

# Every usable pixel with its 25 template values. Each template is a coadd of the other visits.
USABLE_PIXELS_SQL = f"""
    WITH samples AS MATERIALIZED (
        SELECT visit, px, py, 20 * px + x - 1 AS gx, 20 * py + y - 1 AS gy, weight,
               s * v AS v, s * s * variance AS variance
        FROM (FROM ({WARP_PIXELS}) WHERE {IS_CLEAN_PIXEL} AND {IS_INNER_PIXEL})
        JOIN ({CONTRIBUTING_WARPS}) USING (visit, px, py)
    ),
    taps AS MATERIALIZED (
        SELECT *, gx + dx AS tx, gy + dy AS ty FROM samples, {offsets(2, "dx", "dy")}
    ),
    templates AS (
        SELECT a.visit, tx, ty, sum(weight * v) / sum(weight) AS t,
               sum(weight ^ 2 * variance) / sum(weight) ^ 2 AS u
        FROM (SELECT DISTINCT visit, tx, ty FROM taps) a
        JOIN samples b ON gx = tx AND gy = ty AND a.visit != b.visit
        GROUP BY ALL
    )
    SELECT visit, px, py, gx, gy, v, sqrt(variance + max(u) FILTER (dx = 0 AND dy = 0)),
           list(t ORDER BY dy, dx)
    FROM taps JOIN templates USING (visit, tx, ty)
    GROUP BY visit, px, py, gx, gy, v, variance HAVING count(*) = 25 ORDER BY visit, px, py
"""
STARS = [
    (7, 8, 900),
    (14, 14, 400),
    (20.6, 6.2, 1200),
    (27, 15, 700),
    (34.5, 9, 500),
    (6, 16, 300),
]


def tables(spark, images: dict[int, np.ndarray]):
    """Build warp pixel and header DataFrames, splitting each 22 x 42 image into two adjacent patches."""
    warps = [(visit, px) for visit in images for px in (0, 1)]
    pixels = [
        make_warp_rows(v, px, 0, images[v][:, 20 * px : 20 * px + 22])
        for v, px in warps
    ]
    headers = [make_warp_header(visit, px, 0) for visit, px in warps]
    return make_raw_df(spark, "warp_pixels", sum(pixels, [])), make_raw_df(
        spark, "warp_headers", headers * 2
    )


@pytest.fixture(scope="module")
def visits():
    """Return images keyed by visit. Visit 0 has a wider PSF than the others and contains a transient."""
    noise = np.random.default_rng(2).normal(size=(9, 22, 42))
    images = {
        visit: make_star_field((22, 42), STARS, 1.1) + noise[visit]
        for visit in range(1, 9)
    }
    wide_psf_image = (
        make_star_field((22, 42), [*STARS, (13, 5, 30)], 1.3) * (1.1 / 1.3) ** 2
    )
    return images | {0: wide_psf_image + noise[0]}


def test_query_matches_per_visit_coadd_and_kernel_fit(spark, data_dir, duck):
    expected = []
    for (visit, *_), rows in groupby(
        duck.sql(USABLE_PIXELS_SQL).fetchall(), lambda row: row[:3]
    ):
        x, y, v, noise, template_values = map(np.array, list(zip(*rows))[3:])
        design = np.vstack([template_values / noise[:, None], 10 * np.eye(25)])
        diff = (
            v
            - template_values
            @ np.linalg.lstsq(design, [*v / noise, *10 * np.eye(25)[12]])[0]
        )
        columns = (
            x.tolist(),
            y.tolist(),
            diff,
            diff / noise,
            (np.abs(diff) > 5 * noise).tolist(),
        )
        expected += [(visit, *row) for row in zip(*columns)]
    assert expected
    assert_same_rows(stacking.difference_images(spark, data_dir), expected, 1e-6)


def test_subtraction_removes_constant_stars_and_keeps_transient(spark, visits, output):
    pixels_df = subtract_templates(*tables(spark, visits), SKY_MAP, output)

    changed = np.array(rows_of(pixels_df.where("changed"), "visit", "grid_x", "grid_y"))
    is_transient = (changed[:, 0] == 0) & (
        np.abs(changed[:, 1:] - (12, 4)).max(axis=1) <= 2
    )
    assert is_transient.sum() >= 5 and (~is_transient).sum() == 0
    # Without the PSF-matching kernel, every star would be flagged as changed.
    assert np.count_nonzero(np.abs(visits[0] - visits[1]) > 5 * np.sqrt(2)) > 100

    kernels = spark.read.parquet(f"{output}/kernels").collect()
    assert len(kernels) == 18 and sum(row.n_changed for row in kernels) == len(changed)
    np.testing.assert_allclose([sum(row.kernel) for row in kernels], 1, atol=0.02)


def test_result_is_independent_of_tile_size_partitioning_and_fan_in(spark, visits):
    pixels_df, headers_df = tables(spark, visits)
    warps_df = select_contributing_warps(pixels_df, headers_df)
    single_tile = difference_images(pixels_df, warps_df, SKY_MAP)
    tiled = difference_images(
        pixels_df.repartition(5), warps_df, SKY_MAP, side=7, fan_in=3
    )
    assert_same_rows(
        explode_difference_pixels(tiled.tiles, SKY_MAP),
        explode_difference_pixels(single_tile.tiles, SKY_MAP),
        1e-8,
    )


def test_identical_visits_cancel_and_excluded_warps_record_reason(
    spark, visits, output
):
    pixels_df, headers_df = tables(spark, {1: visits[1], 2: visits[1]})
    unmatched_rows = [
        *make_warp_rows(3, 9, 9, np.ones((22, 22))),
        *make_warp_rows(4, 9, 9, np.ones((22, 22))),
    ]
    pixels_df = pixels_df.union(make_raw_df(spark, "warp_pixels", unmatched_rows))
    headers_df = headers_df.union(
        make_raw_df(spark, "warp_headers", [make_warp_header(3, 9, 9)])
    )

    result_df = subtract_templates(pixels_df, headers_df, SKY_MAP, output)

    assert rows_of(result_df.agg(count("*"), F.max(F.abs("diff")) < 1e-9)) == [
        (2 * 36 * 16, True)
    ]
    excluded_warps = rows_of(
        spark.read.parquet(f"{output}/left_out_warps"), *WARP_KEYS, "reason"
    )
    assert excluded_warps == [(3, 9, 9, "no_template"), (4, 9, 9, "no_header")]
    assert subtract_templates(pixels_df.limit(0), headers_df, SKY_MAP, output).isEmpty()


def test_extreme_outlier_does_not_corrupt_template_of_same_visit(spark, visits, output):
    # Inject the outlier on the border, where it contributes to templates but is not itself usable.
    outlier_image = visits[1].copy()
    outlier_image[1, 10] = 1e30
    result_df = subtract_templates(
        *tables(spark, {1: outlier_image, 2: visits[1]}), SKY_MAP, output
    )
    assert result_df.where("visit = 1").agg(F.max(F.abs("diff"))).first()[0] < 1e-9


def test_single_tile_patches_are_solved_without_materializing_templates(
    spark, visits, monkeypatch
):
    pixels_df, headers_df = tables(spark, visits)
    # Keep three visits in the right patch and its halo, and all nine in the left patch.
    pixels_df = pixels_df.where("visit < 3 OR (px = 0 AND x < 19)")
    warps_df = select_contributing_warps(pixels_df, headers_df)
    tiled = difference_images(pixels_df, warps_df, SKY_MAP, side=10)
    monkeypatch.setattr(
        differencing, "scratch_table", lambda *_: pytest.fail("stored a table")
    )
    single_tile = difference_images(pixels_df, warps_df, SKY_MAP, fan_in=4)
    assert_same_rows(
        explode_difference_pixels(single_tile.tiles, SKY_MAP),
        explode_difference_pixels(tiled.tiles, SKY_MAP),
        1e-8,
    )
    kernel_dfs = (
        result.kernels.select(*WARP_KEYS, posexplode("kernel"))
        for result in (single_tile, tiled)
    )
    assert_same_rows(*kernel_dfs, 1e-8)


def test_pixels_are_packed_before_shuffle_join(spark, visits, settings, monkeypatch):
    def checkpoint_spy(df):
        plans.append(get_executed_plan(df))
        return staging.checkpoint(df)

    plans, (pixels_df, headers_df) = [], tables(spark, {1: visits[1], 2: visits[2]})
    settings(staging.BROADCAST_BYTES_CONF_KEY, 0)
    monkeypatch.setattr(differencing, "checkpoint", checkpoint_spy)
    tiles_df = difference_images(
        pixels_df, select_contributing_warps(pixels_df, headers_df), SKY_MAP
    ).tiles
    assert plans[0].index("SortMergeJoin") < plans[0].rindex("MapInArrow")
    assert rows_of(tiles_df, "n_usable") == [(18 * 16,)] * 4


def test_pixels_are_read_once(spark, visits, output):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    rows_read = spark.sparkContext.accumulator(0)
    pixels_df, headers_df = tables(spark, {1: visits[1], 2: visits[2]})
    result_df = subtract_templates(
        pixels_df.mapInArrow(count_rows, pixels_df.schema), headers_df, SKY_MAP, output
    )
    assert result_df.count() == 2 * 36 * 16 and rows_read.value == pixels_df.count()


def test_unusable_tiles_are_pruned_before_shuffle(spark, visits, monkeypatch):
    def map_groups_spy(df, *args):
        shuffled_keys.update(rows_of(df, *differencing.TILE_KEYS))
        return original_map_groups(df, *args)

    shuffled_keys = set()
    original_map_groups = differencing.map_groups
    pixels_df, headers_df = tables(spark, {1: visits[1], 2: visits[2]})
    pixels_df = pixels_df.union(
        make_raw_df(spark, "warp_pixels", [*make_warp_rows(3, 9, 9, np.ones((22, 22)))])
    )
    headers_df = headers_df.union(
        make_raw_df(spark, "warp_headers", [make_warp_header(3, 9, 9)])
    )
    monkeypatch.setattr(differencing, "map_groups", map_groups_spy)
    tiles_df = difference_images(
        pixels_df, select_contributing_warps(pixels_df, headers_df), SKY_MAP
    ).tiles
    assert (
        shuffled_keys == {(0, 0), (1, 0)}
        and rows_of(tiles_df, "n_usable") == [(18 * 16,)] * 4
    )


@pytest.mark.parametrize("level, is_factored", [(0, False), (90, False), (1e6, True)])
def test_kernel_fit_uses_factorization_only_for_bright_tiles(
    level, is_factored, monkeypatch
):
    rng = np.random.default_rng(0)
    config = differencing.KernelMatchConfig()
    factor_calls = []
    template = rng.normal(level, 3, 24 * 24)
    usable = np.arange(50, 450)
    v = template[usable - 1] + rng.normal(size=400)
    original_factor = differencing._factor
    monkeypatch.setattr(
        differencing,
        "_factor",
        lambda *args: factor_calls.append(args) or original_factor(*args),
    )

    pair = differencing._Pair(usable, v, np.ones(400), template)
    kernel = differencing._fit_single_tile_kernel(pair, 24, config)

    design = np.vstack(
        [template[usable[:, None] + config.offsets(24)], 10 * np.eye(25)]
    )
    expected = np.linalg.lstsq(design, [*v, *10 * np.eye(25)[12]])[0]
    np.testing.assert_allclose(kernel, expected, atol=1e-9)
    assert bool(factor_calls) == is_factored
