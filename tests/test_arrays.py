"""Tests that tile and cell transformations preserve values and their coordinates."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from lumatile.model import NO_DATA, SUBJECT_KEYS, VOLUME_KEYS, XYZ
from lumatile.operators import cells, tiles
from tests.support.compare import assert_same_rows, rows_of
from tests.support.phantoms import make_image_df, collect_images

RNG = np.random.default_rng(0)
IMAGES = {(1, vol): RNG.normal(size=(7, 5, 3)) for vol in (4, 0, 9)} | {
    (2, 1): np.ones((2, 2, 2))
}
CELLS = [
    (*key, *coords, v)
    for key, image in IMAGES.items()
    for coords, v in np.ndenumerate(image)
]


@pytest.fixture
def images(spark):
    return make_image_df(spark, IMAGES)


@pytest.mark.parametrize(
    "grid",
    [tiles.cube_grid(1), tiles.cube_grid(4), tiles.cube_grid(99), tiles.block_grid(4)],
)
def test_retiling_is_lossless(images, grid):
    retiled_df = tiles.cut_tiles(tiles.cut_tiles(images, grid), tiles.cube_grid(3))
    assert_same_rows(tiles.to_cells(retiled_df, VOLUME_KEYS, XYZ, v="data"), CELLS, 0)
    assert_same_rows(tiles.assemble_images(retiled_df, VOLUME_KEYS), images)


@pytest.mark.parametrize(
    ("padding", "expected"),
    [
        ("zero", [0, 0, 0, 0, 1, 2, 3, 0, 0, 0]),
        ("missing", [None] * 4 + [1, 2, 3] + [None] * 3),
        ("mirror", [1, 2, 3, 2, 1, 2, 3, 2, 1, 2]),
        ("symmetric", [3, 3, 2, 1, 1, 2, 3, 3, 2, 1]),
    ],
)
def test_halo_can_be_wider_than_image(spark, padding, expected):
    image_df = make_image_df(spark, {(1, 0): np.array([1.0, 2.0, 3.0])})
    assert (
        tiles.cut_tiles(image_df, tiles.cube_grid(2), 4, padding).first().data
        == expected
    )


def test_halo_requires_whole_image(images):
    with pytest.raises(Exception, match="whole image"):
        tiles.cut_tiles(
            tiles.cut_tiles(images, tiles.cube_grid(4)), tiles.cube_grid(2), halo=1
        ).collect()


def test_planes_stay_aligned_across_chunks(images, monkeypatch):
    monkeypatch.setattr(tiles, "ZIP_LENGTH", 4)
    doubled_df = images.selectExpr("*", "transform(data, v -> 2 * v) AS twice")
    cells_df = tiles.to_cells(doubled_df, VOLUME_KEYS, XYZ, v="data", w="twice")
    assert_same_rows(cells_df, [(*cell, 2 * cell[-1]) for cell in CELLS], 0)


def test_pack_cells_fills_missing_cells_with_null(spark):
    rows = [(1, 0, 1, 5.0, 2), (1, 2, 2, None, 0), (1, 1, 0, 7.0, 4)]
    sparse_df = spark.createDataFrame(rows, "k int, y int, x int, v float, mask int")
    packed_df = tiles.pack_cells(
        sparse_df, ["k"], ["y", "x"], [3, 3], 2, data="v", flags="mask"
    )
    assert rows_of(packed_df, "origin", "shape", "data", "flags") == [
        ([0, 0], [2, 2], [None, 5.0, 7.0, None], [NO_DATA, 2, 4, NO_DATA]),
        ([2, 2], [1, 1], [None], [0]),
    ]


@pytest.mark.parametrize("partitions", [1, 3])
def test_means_are_correct_when_partial_sums_are_flushed(
    images, partitions, monkeypatch
):
    monkeypatch.setattr(tiles, "COMBINE_VALUES", 1)
    interleaved_df = images.repartition(partitions).sortWithinPartitions("vol")
    means = collect_images(
        tiles.mean_tiles(interleaved_df, SUBJECT_KEYS, tiles.block_grid(2)),
        "subject_id",
    )
    np.testing.assert_allclose(
        means[1,], np.mean([IMAGES[1, vol] for vol in (0, 4, 9)], axis=0)
    )
    np.testing.assert_array_equal(means[2,], IMAGES[2, 1])


def test_explode_series_restores_volumes(images):
    gathered_df = tiles.gather_tiles(images, SUBJECT_KEYS, "vol", tiles.cube_grid(3))
    series_df = tiles.to_series(gathered_df, SUBJECT_KEYS, XYZ)
    assert rows_of(series_df.select("members").distinct()) == [([0, 4, 9],), ([1],)]
    assert_same_rows(
        tiles.explode_series(series_df, "vol").select(*VOLUME_KEYS, *XYZ, "v"), CELLS, 0
    )


def test_larger_groups_use_smaller_tiles(spark):
    depths_df = spark.createDataFrame(
        [(1,), (288,), (10_000,), (4_000_000,)], "depth bigint"
    )
    sides = rows_of(depths_df.select("depth", tiles.cube_side_expr("depth")))
    assert [side for _, side in sides] == [48, 24, 6, 1]
    assert all(depth * side**3 <= tiles.GROUP_VALUES for depth, side in sides)


def test_reshape_transposes_like_numpy(spark):
    grid_df = cells.build_grid(
        spark, {"x": 2, "y": 3, "z": 4}, v=expr("(x * 3 + y) * 4 + z")
    )
    matrix_df = cells.reshape(grid_df, {"z": 4, "x": 2, "y": 3}, {"i": 6, "j": 4})
    expected = np.arange(24).reshape(2, 3, 4).transpose(2, 0, 1).reshape(6, 4)
    assert rows_of(matrix_df, "i", "j", "v") == [
        (*coords, v) for coords, v in np.ndenumerate(expected)
    ]


def test_subarray_is_half_open(spark):
    grid_df = cells.build_grid(spark, {"x": 9}, v=col("x"))
    assert rows_of(cells.subarray(grid_df, {"x": (3, 5)})) == [(0, 3), (1, 4)]
    assert rows_of(cells.subarray(grid_df, {"x": (3, 5)}, rebase=False)) == [
        (3, 3),
        (4, 4),
    ]


def test_concat_offsets_indices_by_per_key_length(spark):
    parts = [
        [(1, 0, "a"), (1, 1, "b")],
        [(1, 0, "c"), (2, 0, "d")],
        [(2, 0, "e"), (1, 0, "f")],
    ]
    dfs = [spark.createDataFrame(rows, "k int, t int, v string") for rows in parts]
    expected = [
        (1, 0, "a"),
        (1, 1, "b"),
        (1, 2, "c"),
        (1, 3, "f"),
        (2, 0, "d"),
        (2, 1, "e"),
    ]
    assert rows_of(cells.concat(dfs, ["k"], "t")) == expected


def test_rows_are_numbered_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(3000).selectExpr(
        "if(id % 10 = 0, 1, 2) AS k", "id * 7919 % 3001 AS v"
    )
    numbered_df = cells.number_rows(df, ["k"], ["v"], "n", start=1).table
    expected_df = df.selectExpr(
        "*", "bigint(row_number() OVER (PARTITION BY k ORDER BY v)) AS n"
    )
    assert_same_rows(numbered_df, expected_df)
