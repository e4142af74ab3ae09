"""Tests for user-defined functions called from Python and SQL."""

import numpy as np
import pytest

from lumatile.model import SUBJECT_KEYS, VOLUME_KEYS
from lumatile.operators.sql_functions import register_functions
from lumatile.operators.stencils import map_tiles
from lumatile.operators.tiles import cube_grid, get_plane_array
from lumatile.operators.user_functions import (
    Fold,
    flat_map_images,
    fold_images,
    map_images,
)
from tests.support.compare import rows_of
from tests.support.phantoms import make_image_df, collect_images


@pytest.fixture
def images(spark):
    return make_image_df(
        spark, {(1, vol): np.full((2, 3), float(vol)) for vol in (3, 0, 2, 1)}
    )


def test_exceptions_and_schema_mismatches_fail_only_affected_rows(images):
    def describe(image):
        return ["not a number", 1 / image.vol][image.vol != 2], get_plane_array(image)[
            0
        ]

    schema = "share double, top array<float>"
    rows = rows_of(map_images(images.coalesce(1), ["vol"], describe, schema))

    assert [row[:4] for row in rows] == [
        (0, True, None, None),
        (1, False, 1.0, [1.0] * 3),
        (2, True, None, None),
        (3, False, 1 / 3, [3.0] * 3),
    ]
    assert "ZeroDivisionError" in rows[0][4]


def test_flat_map_numbers_output_rows_per_image(images):
    result_df = flat_map_images(
        images, VOLUME_KEYS, lambda image: zip("abc"[: image.vol]), "letter string"
    )
    expected = [(1, vol, i, "abc"[i]) for vol in range(4) for i in range(vol)]
    assert rows_of(result_df) == expected


def test_fold_processes_images_in_order(images):
    digits_fold = Fold(
        lambda tile: tile.data,
        lambda acc, tile: 10 * acc + tile.data,
        lambda acc: (acc,),
    )
    result_df = fold_images(
        images, SUBJECT_KEYS, "vol", digits_fold, "data array<double>", cube_grid(2)
    )
    assert (collect_images(result_df)[()] == 123).all()


def test_tile_function_must_return_core_without_halo(images):
    with pytest.raises(Exception, match="tile function returned"):
        map_tiles(images, lambda window: window, side=2, halo=1).collect()


def test_sql_functions(spark):
    register_functions(spark)
    row = spark.sql("""SELECT image_mean(array(1F, 2F)), fractional_anisotropy(1, 0, 0),
                  noise_level(array(1F), array(2, 2, 2)),
                  split_blocks(array(1F, 2F, 3F), array(3), 2).data,
                  split_blocks(CAST(NULL AS ARRAY<FLOAT>), array(3), 2)""").first()
    assert tuple(row) == (1.5, 1.0, None, [[1.0], [2.0, 3.0]], [])


def test_sql_split_blocks_preserves_double_precision(spark):
    register_functions(spark)
    blocks = spark.sql(
        "SELECT inline(split_blocks(array(16777217D, 0.1D), array(2), 2))"
    )
    assert rows_of(blocks, "data") == [([0.1],), ([16777217.0],)]
