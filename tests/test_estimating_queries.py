"""Tests for queries specified by error bounds or properties rather than exact results."""

import numpy as np
import pytest

from lumatile.queries import custom, exposures, stacking
from lumatile.queries.inputs_sql import (
    IS_CLEAN_PIXEL,
    IS_INNER_PIXEL,
    VALID_EXPOSURES,
    WARP_HEADERS,
    WARP_PIXELS,
)
from tests.support.compare import assert_same_rows
from tests.support.sessions import fetch_rows


def test_patch_quantiles_are_within_rank_error(spark, data_dir, duck):
    reference_sql = f"SELECT px, py, list(v) AS vs FROM ({WARP_PIXELS}) WHERE {IS_CLEAN_PIXEL} GROUP BY ALL"
    samples = {
        (row["px"], row["py"]): np.array(row["vs"])
        for row in fetch_rows(duck, reference_sql)
    }

    rows = stacking.approx_patch_quantiles(spark, data_dir).collect()

    assert sorted((row.px, row.py) for row in rows) == sorted(samples)
    for row in rows:
        values = samples[row.px, row.py]
        assert row.n_samples == len(values)
        assert list(row[3:]) == sorted(row[3:])
        for name, q in stacking.DISPLAY_QUANTILES.items():
            assert row[name] in values
            assert (values < row[name]).sum() <= (q + 0.005) * len(values) + 1
            assert (values <= row[name]).sum() >= (q - 0.005) * len(values) - 1


def test_sky_coverage_is_within_five_percent(spark, data_dir, duck):
    reference_sql = f"""
        SELECT (observed_at - INTERVAL 12 HOUR)::DATE AS night,
               list((20 * py + y)::BIGINT * 100000 + 20 * px + x) AS places
        FROM ({WARP_PIXELS}) JOIN ({WARP_HEADERS}) USING (visit, px, py)
        WHERE {IS_CLEAN_PIXEL} AND {IS_INNER_PIXEL} AND observed_at IS NOT NULL GROUP BY ALL ORDER BY night
    """
    rows = sorted(stacking.approx_sky_coverage(spark, data_dir).collect())
    seen_pixels = set()
    for row, night in zip(rows, fetch_rows(duck, reference_sql), strict=True):
        seen_pixels.update(night["places"])
        assert (row.night, row.n_samples) == (night["night"], len(night["places"]))
        assert row.night_pixels == pytest.approx(
            len(set(night["places"])), rel=0.05, abs=2
        )
        assert row.total_pixels == pytest.approx(len(seen_pixels), rel=0.05, abs=2)


def test_image_function_failures_are_recorded(spark, data_dir, duck):
    expected = []
    for upload in fetch_rows(
        duck, "SELECT DISTINCT ON (upload_id) * FROM ccd_exposures"
    ):
        values = np.array(upload["image"] or [], float)
        has_valid_size = len(values) == upload["width"] * upload["height"]
        values = values[np.isfinite(values)]
        result = True, None, None
        if (
            has_valid_size
            and len(values)
            and (mad := np.median(abs(values - np.median(values))))
        ):
            result = False, np.median(values), (values.max() - np.median(values)) / mad
        expected.append((upload["upload_id"], *result))

    table = custom.map_images_with_failures(spark, data_dir).toArrow()

    assert_same_rows(table.drop_columns("message"), expected)
    for row in table.to_pylist():
        assert row["message"] if row["failed"] else row["message"] is None


def test_fitted_psf_width_matches_reported_seeing(spark, data_dir, duck):
    seeing_rows = fetch_rows(
        duck, f"SELECT visit, ccd, seeing FROM ({VALID_EXPOSURES}) WHERE seeing > 0"
    )
    seeing = {(row["visit"], row["ccd"]): row["seeing"] for row in seeing_rows}

    models = exposures.psf_model_fit(spark, data_dir).where("n_stars > 0").collect()

    widths = {(model.visit, model.ccd): model.sigma_centre for model in models}
    relative_errors = [
        widths[key] / seeing[key] - 1 for key in widths.keys() & seeing.keys()
    ]
    assert relative_errors and np.median(np.abs(relative_errors)) < 0.1
