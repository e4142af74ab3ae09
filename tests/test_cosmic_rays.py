"""Tests for cosmic ray detection and repair on injected hits and the sample exposures."""

import numpy as np
import pytest

from lumatile.model import BAD, COSMIC_RAY, SAT
from lumatile.operators.sky.cosmic_rays import (
    HitFinder,
    explode_hits,
    repair_cosmic_rays,
)
from lumatile.plans.characterization import repair_exposures
from lumatile.queries import exposures
from lumatile.queries.exposures_sql import SUBTRACTED_PIXELS
from lumatile.queries.inputs import read_exposures
from lumatile.queries.inputs_sql import IS_CLEAN_PIXEL, IS_GOOD_PIXEL, offsets
from tests.support.compare import rows_of
from tests.support.phantoms import make_exposure_upload, make_raw_df, make_star_field
from tests.support.sessions import fetch_rows

# `sure` marks a definite hit, far brighter than its eight good neighbours. `smooth` marks a pixel
# that is consistent with PSF-blurred light.
CLASSIFIED_PIXELS_SQL = f"""
    WITH good AS MATERIALIZED (
        FROM (FROM ({SUBTRACTED_PIXELS}) WHERE {IS_GOOD_PIXEL})
        LEFT JOIN (SELECT * RENAME (v AS listed_v) FROM hits) USING (visit, ccd, x, y)
    ),
    around AS (
        SELECT visit, ccd, g.x + dx AS x, g.y + dy AS y,
               count(*) FILTER (greatest(abs(dx), abs(dy)) = 1) AS n_near,
               max(v) FILTER (greatest(abs(dx), abs(dy)) = 1) AS highest_near,
               avg(v) FILTER (abs(dx) + abs(dy) = 1) AS beside,
               min(v) FILTER (listed_v IS NULL) AS low, max(v) FILTER (listed_v IS NULL) AS high
        FROM good g, {offsets(2, "dx", "dy")} GROUP BY ALL
    )
    SELECT v, listed_v, repaired_v, low, high,
           v > 15 * sqrt(variance) AND n_near = 8 AND highest_near < v / 5 AS sure,
           v <= 3 * sqrt(variance) + 2 * greatest(beside, 0) AS smooth
    FROM (FROM good WHERE {IS_CLEAN_PIXEL}) JOIN around USING (visit, ccd, x, y)
    WHERE sure OR listed_v IS NOT NULL
"""


def make_upload_with_hits(
    signal: np.ndarray, hits: dict[tuple, float], **overrides
) -> dict:
    """Build an upload with hits injected at (x, y). As in real data, the variance plane excludes them."""
    upload = make_exposure_upload(1, 1, 1, signal, **overrides)
    for (x, y), charge in hits.items():
        upload["image"][y * signal.shape[1] + x] += charge
    return upload


def collect_hits(
    spark, upload: dict, detector: HitFinder = HitFinder()
) -> dict[tuple, float | None]:
    hits_df = explode_hits(
        repair_cosmic_rays(make_raw_df(spark, "ccd_exposures", [upload]), detector)
    )
    return {(row.x, row.y): row.repaired_v for row in hits_df.collect()}


def test_query_returns_all_definite_hits_and_no_smooth_pixels(spark, data_dir, duck):
    hits = exposures.repair_cosmic_rays(spark, data_dir).toArrow()
    duck.register("hits", hits)
    classified_pixels = fetch_rows(duck, CLASSIFIED_PIXELS_SQL)
    assert len(classified_pixels) == hits.num_rows
    for pixel in classified_pixels:
        assert pixel["listed_v"] == pytest.approx(pixel["v"]) and not pixel["smooth"]
        if pixel["low"] is None:
            assert pixel["repaired_v"] is None
        else:
            assert pixel["low"] - 1e-9 <= pixel["repaired_v"] <= pixel["high"] + 1e-9


@pytest.mark.parametrize("sigma", [0.75, 1.4])
def test_hits_are_flagged_and_star_cores_are_not(spark, output, sigma):
    rng, shape = np.random.default_rng(3), (150, 150)
    stars = [(*rng.uniform(0, 149, 2), 10 ** rng.uniform(1.3, 4)) for _ in range(60)]
    hits = {
        tuple(rng.integers(0, 150, 2).tolist()): rng.uniform(40, 4000)
        for _ in range(100)
    }
    upload = make_upload_with_hits(make_star_field(shape, stars, sigma), hits)

    detected_df = repair_exposures(
        make_raw_df(spark, "ccd_exposures", [upload]), output
    )
    detected = set(rows_of(detected_df, "x", "y"))

    assert len(detected & set(hits)) >= 0.9 * len(hits) and not detected - set(hits)
    (stored,) = read_exposures(spark, output).collect()
    flagged = np.array(stored.mask) == COSMIC_RAY
    assert {(x, y) for y, x in np.argwhere(flagged.reshape(shape)).tolist()} == detected
    before = np.float32(upload["image"])
    after = np.float32(stored.image)
    np.testing.assert_array_equal(after[~flagged], before[~flagged])
    clean_image = np.array(
        make_upload_with_hits(make_star_field(shape, stars, sigma), {})["image"]
    )
    assert np.median(np.abs(after - clean_image)[flagged]) < 3


def test_additional_passes_detect_entire_track(spark):
    track = {(x, 9): 800 for x in range(5, 12)}
    upload = make_upload_with_hits(make_star_field((20, 30), [(22, 10, 5000)]), track)
    assert collect_hits(spark, upload).keys() < track.keys()
    repaired = collect_hits(spark, upload, HitFinder(passes=6))
    assert repaired.keys() == track.keys() and max(map(abs, repaired.values())) < 5


def test_masked_pixels_are_excluded_from_detection_and_interpolation(spark):
    mask = np.zeros((12, 24), int)
    mask[2:7, 2:7], mask[4, 4], mask[9, 20], mask[9, 14] = BAD, 0, SAT, BAD
    hits = dict.fromkeys([(4, 4), (20, 9), (14, 9), (23, 0)], 900)
    detected = collect_hits(
        spark,
        make_upload_with_hits(np.zeros(mask.shape), hits, mask=mask.ravel().tolist()),
    )
    assert detected == {(4, 4): None, (23, 0): pytest.approx(0, abs=6)}
    assert (
        collect_hits(
            spark, make_upload_with_hits(np.zeros((1, 1)), {(0, 0): 900}, mask=[BAD])
        )
        == {}
    )
