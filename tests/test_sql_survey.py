"""Tests for the SQL sky survey: parity with the DataFrame implementation, and table operators."""

import numpy as np
import pytest

from lumatile.model import PATCH
from lumatile.operators.sky.exposures import get_latest_exposures
from lumatile.operators.sky.warping import patches_to_cells
from lumatile.operators.sql_functions import register_table_operator
from lumatile.plans import sky, sql_survey
from lumatile.queries.inputs import SKY_MAP
from lumatile.sources.warehouse import Warehouse
from tests.support.compare import (
    assert_same_rows,
    get_executed_plan,
    get_file_mtimes,
    rows_of,
)
from tests.support.phantoms import (
    make_exposure_upload,
    make_raw_df,
    make_image_df,
    make_star_field,
    make_wcs,
)

# Keep tiles smaller than a patch, as they are at full scale.
SETTINGS = sky.Settings(SKY_MAP, tile_side=12)


@pytest.fixture(scope="module")
def uploads(spark):
    """Return five visits of two overlapping sensors with distinct zero points, plus an invalid exposure."""
    rows = []
    for visit, ccd in np.ndindex(5, 2):
        x = 48990.3 + 14 * ccd + visit
        y = 48995.6 - visit
        gain = 1 + ccd + visit / 10
        field = make_star_field(
            (28, 24), [((49009 - x) / 0.97, (49008 - y) / 0.97, 90 * gain)]
        )
        overrides = {"wcs": make_wcs(x, y), "flux_mag0": 6e10 * gain}
        rows.append(make_exposure_upload(len(rows), visit, ccd, field, **overrides))
    invalid_row = rows[0] | {"upload_id": 99, "visit": 9, "image": None}
    return make_raw_df(spark, "ccd_exposures", [*rows, rows[3], invalid_row])


@pytest.fixture
def warehouse(spark, uploads, output):
    warehouse = Warehouse(spark, output, buckets=3)
    sql_survey.run_survey(warehouse, uploads, SETTINGS, fan_in=2)
    return warehouse


def assert_same_survey(spark, uploads):
    calibrated = sky.build_calibrated_tiles(
        get_latest_exposures(uploads), SETTINGS
    ).where("reason IS NULL")
    expected = sky.build_coadd_tiles(
        sky.build_mosaic_tiles(calibrated, SETTINGS), SETTINGS
    )
    coadd_dfs = spark.table("survey_coadds"), expected
    assert_same_rows(
        *(patches_to_cells(tiles, PATCH, n_used="n_used") for tiles in coadd_dfs)
    )
    assert_same_rows(
        spark.table("survey_sources"),
        sky.detect_coadd_sources(expected, SETTINGS),
        1e-6,
    )
    star = spark.sql("FROM survey_sources ORDER BY peak DESC").first()
    assert (star.cx, star.cy) == pytest.approx((49009, 49008), abs=0.1)


def test_sql_survey_matches_dataframe_survey(spark, uploads, warehouse):
    assert_same_survey(spark, uploads)
    rejected = spark.sql(
        "SELECT visit, reason FROM survey_calibrated WHERE reason IS NOT NULL"
    )
    assert rows_of(rejected) == [(9, "bad_planes")]

    assert "Exchange" not in get_executed_plan(spark.sql(sql_survey.WEIGHTS_SQL))
    mosaics = spark.sql(sql_survey.MOSAICS_SQL.format(buckets=3)).repartition(
        3, "visit", *PATCH
    )
    assert get_executed_plan(mosaics).count("Exchange") == 1
    tree_agg_df = spark.sql(
        sql_survey.build_coadd_sql(4, 2), {"fan_in": 2, "zero_point": 1.0}
    )
    assert get_executed_plan(tree_agg_df).count("Exchange") == 3


def test_restacking_with_new_weights_reuses_mosaics(spark, uploads, warehouse):
    original_mtimes = get_file_mtimes(f"{warehouse.location}/survey_mosaics")
    weights_sql = "SELECT visit, px, py, if(visit IN (1, 4), weight, 0) AS weight FROM survey_weights"
    sql_survey.store_weights(warehouse, spark.sql(weights_sql))
    spark.sql("DROP TABLE survey_mosaics")

    depths = sql_survey.stack_survey(Warehouse(spark, warehouse.location), SETTINGS)

    assert max(rows_of(depths, "max_visits")) == (2,)
    assert_same_survey(spark, uploads.where("visit IN (1, 4)"))
    assert get_file_mtimes(f"{warehouse.location}/survey_mosaics") == original_mtimes


def test_empty_input_produces_empty_tables(spark, uploads, output):
    assert sql_survey.run_survey(
        Warehouse(spark, output, 2), uploads.limit(0), SETTINGS
    ).isEmpty()


def test_unsupported_settings_raise_value_error(spark):
    with pytest.raises(ValueError, match="blur"):
        sql_survey.register_survey_functions(spark, sky.Settings(psf_target=2.0))
    with pytest.raises(ValueError, match="fan-in"):
        sql_survey.build_coadd_sql(5, 1)


def test_table_operator_emits_zero_or_more_rows_per_input_row(spark):
    def double_bright_rows(image):
        rows = image.data.reshape(image.shape)
        return ((y, 2 * row) for y, row in enumerate(rows) if np.nansum(row) > 2)

    images = {
        (1, 0): np.array([[1, np.nan], [np.nan, 3], [4, 5]]),
        (2, 0): np.zeros((2, 2)),
    }
    output_schema = "y int, doubled array<double>"
    register_table_operator(
        spark, "bright_rows", double_bright_rows, output_schema, "subject_id long"
    )
    result = spark.sql(
        "FROM bright_rows(TABLE({images}))", images=make_image_df(spark, images)
    )
    assert rows_of(result) == [(1, 1, [None, 6.0]), (1, 2, [8.0, 10.0])]
