"""Unit tests for column expressions, using hand-picked inputs."""

from math import inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lumatile.functions import diffusion, indexing, paths, pixels, text, wcs
from lumatile.model import EDGE, FULL_PATCHES, SAT
from tests.support.phantoms import make_wcs

PAIR_SCHEMA = "a double, b double"


def evaluate(spark, rows, schema, *expressions):
    result = spark.createDataFrame(rows, schema).select(*expressions).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in result]


def test_numbers_are_parsed_strictly(spark):
    valid_cases = {"-1": -1.0, "2.": 2.0, " .5e-3\r": 0.0005, "\t+1E2": 100.0}
    invalid_cases = dict.fromkeys(
        [None, "", "nan", "Infinity", "1e999", "1f", "0x10", "1\n", "1,5", "−1"]
    )
    fields = [(field,) for field in valid_cases | invalid_cases]
    parsed = evaluate(spark, fields, "f string", text.parse_number("f"))
    assert parsed == list((valid_cases | invalid_cases).values())


def test_parse_measurement_uses_default_only_for_unparseable_values(spark):
    fields = [("3",), ("-INF",), ("oops",), ("",)]
    assert evaluate(spark, fields, "f string", text.parse_measurement("f", 9.0)) == [
        3,
        None,
        9,
        9,
    ]
    assert evaluate(spark, fields, "f string", text.parse_measurement("f")) == [
        3,
        None,
        None,
        None,
    ]


def test_parse_number_rejects_long_field_without_backtracking(spark):
    assert evaluate(
        spark, [("1" * 500_000 + "x",)], "f string", text.parse_number("f")
    ) == [None]


def test_ravel_and_unravel_match_numpy_beyond_32_bits(spark):
    shape = [2000, 174, 145, 288]
    flat_indices = [0, 287, 288, 14_532_479_999]
    coordinates = indexing.unravel_index("p", shape)
    round_trip_index = indexing.ravel(coordinates, shape)
    rows = evaluate(
        spark, [(p,) for p in flat_indices], "p bigint", *coordinates, round_trip_index
    )
    assert rows == [(*np.unravel_index(p, shape), p) for p in flat_indices]


@pytest.mark.parametrize(
    ("length", "sizes"),
    [(145, [36, 36, 36, 37]), (174, [43, 43, 43, 45]), (3, [0, 0, 0, 3])],
)
def test_block_index_assigns_remainder_to_last_block(spark, length, sizes):
    coordinates = [(c,) for c in range(length)]
    block_indices = evaluate(
        spark, coordinates, "c int", indexing.block_index("c", length, 4)
    )
    assert np.bincount(block_indices).tolist() == sizes


def test_pixel_predicates_never_return_null(spark):
    cases = {
        (1.0, 1.0, EDGE): (True, True),
        (1.0, 1.0, SAT): (True, False),
        **dict.fromkeys(
            [(nan, 1.0, 0), (None, 1.0, 0), (-inf, 1.0, 0)], (False, False)
        ),
        **dict.fromkeys(
            [(1.0, nan, 0), (1.0, 0.0, 0), (1.0, 1.0, None)], (False, False)
        ),
    }
    schema = "v float, variance float, mask int"
    actual = evaluate(spark, list(cases), schema, pixels.is_good(), pixels.is_clean())
    assert actual == list(cases.values())


def test_ids_round_trip_through_exposure_path(spark):
    ids = [(0, 1), (288935, 60), (12345678, 7)]
    path = paths.exposure_path("visit", "ccd")
    parsed = paths.extract_visit(path), paths.extract_ccd(path)
    assert evaluate(spark, ids, "visit long, ccd int", *parsed) == ids


def test_fractional_anisotropy_edge_cases(spark):
    eigenvalues = [(0.0, 0.0, 0.0), (1.0, 1.0, 1.0), (1.0, 0.0, 0.0), (1.7, 0.3, 0.3)]
    schema = "l1 double, l2 double, l3 double"
    actual = evaluate(spark, eigenvalues, schema, diffusion.fractional_anisotropy())
    assert actual == pytest.approx([0, 0, 1, 0.799022], abs=1e-6)


def test_is_white_matter_requires_valid_fa_above_threshold(spark):
    values = [(0.2,), (0.21,), (nan,), (None,)]
    actual = evaluate(spark, values, "fa double", diffusion.is_white_matter())
    assert actual == [False, True, False, False]


@pytest.mark.parametrize("point", [(154.2, -5.0), (0.0001, 30.0), (10.0, 89.99)])
def test_pixel_to_sky_round_trip(spark, point):
    fields = make_wcs(0, 0, degrees=25, mirrored=True) | {
        "crval1": point[0],
        "crval2": point[1],
    }
    header = {name: lit(v) for name, v in fields.items()}
    pixel_coords = [(0.0, 0.0), (-2045.5, 4093.0)]
    sky_coords = evaluate(
        spark, pixel_coords, PAIR_SCHEMA, *wcs.pixel_to_sky(col("a"), col("b"), header)
    )
    assert all(0 <= ra < 360 for ra, _ in sky_coords)
    assert sky_coords[0] == pytest.approx(point)
    round_trip_coords = evaluate(
        spark, sky_coords, PAIR_SCHEMA, *wcs.sky_to_pixel(col("a"), col("b"), header)
    )
    np.testing.assert_allclose(round_trip_coords, pixel_coords, atol=1e-6)


def test_patch_indices_increase_westward_and_northward(spark):
    sky = FULL_PATCHES
    west = (sky.ra - 0.2, sky.dec)
    north = (sky.ra, sky.dec + 0.2)
    points = [(sky.ra, sky.dec), west, north, (sky.ra + 180, -sky.dec)]
    patch = wcs.find_patch(*wcs.sky_to_grid(col("a"), col("b"), sky), sky)
    assert evaluate(spark, points, PAIR_SCHEMA, *patch) == [
        (24, 24),
        (25, 24),
        (24, 25),
        (None, None),
    ]
