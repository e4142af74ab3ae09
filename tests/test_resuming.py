"""Tests for recovery from corrupt files and for what a resumed run reads and recomputes."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from lumatile.model import SMALL_PATCHES
from lumatile.operators.mri.gradients import build_gradient_table
from lumatile.operators.mri.volumes import load_valid_volumes
from lumatile.plans import diffusion, sky
from lumatile.plans.resuming import StageStore
from lumatile.plans.survey import SurveyStore
from lumatile.plans.uploads import EXPOSURE_SPEC, UploadStore
from tests.support import phantoms
from tests.support.compare import assert_same_rows, rows_of
from tests.support.phantoms import (
    make_exposure_upload,
    make_raw_df,
    make_star_field,
    make_wcs,
)

BASE_SETTINGS = sky.Settings(SMALL_PATCHES)
PAYLOAD_COLUMNS = {
    "calibrated": "image",
    "patch_list": "px",
    "mosaics": "image",
    "coadds": "image",
    "labels": "v",
    "sources": "flux",
}


def damage(folder: Path, column: str, keep_time: bool = False) -> None:
    """Corrupt the last byte of one column chunk in each Parquet file, leaving the rest readable."""
    for path in folder.rglob("*.parquet"):
        if (footer := pq.read_metadata(path)).num_rows:
            chunks = map(footer.row_group(0).column, range(footer.num_columns))
            chunk = next(c for c in chunks if c.path_in_schema.split(".")[0] == column)
            start = chunk.dictionary_page_offset or chunk.data_page_offset
            end = start + chunk.total_compressed_size
            content = bytearray(path.read_bytes())
            original_stat = path.stat()
            content[end - 1] ^= 0x55
            path.write_bytes(content)
            path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
            if keep_time:
                os.utime(
                    path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
                )


def make_uploads_df(spark, x_by_visit: dict[int, float]):
    field = make_star_field((30, 30), [(9, 9, 400)])
    rows = [
        make_exposure_upload(v, v, 1, field, wcs=make_wcs(x, 49000.6))
        for v, x in x_by_visit.items()
    ]
    return make_raw_df(spark, "ccd_exposures", rows)


def test_corrupt_stages_are_recomputed(spark, output):
    store = SurveyStore(spark, output, BASE_SETTINGS)
    uploads = make_uploads_df(spark, {1: 49000.3, 2: 50000.3})
    expected = store.run(uploads).sources.rows.toArrow()
    for stage_name, column in PAYLOAD_COLUMNS.items():
        damage(Path(output, stage_name, "rows"), column)

    survey = store.run(uploads)

    assert sum(flux > 2000 for flux in expected["flux"].to_pylist()) == 2
    assert_same_rows(survey.sources.rows, expected)
    for stage_name in PAYLOAD_COLUMNS:
        assert (
            getattr(survey, stage_name).index.where("reused AND n_rows > 0").isEmpty()
        )


def test_corruption_with_unchanged_mtime_fails_until_thorough_run(spark, output):
    def run_stage(thorough: bool = False):
        requested_keys = spark.range(0, 50, 1, 1).selectExpr("id", "0L AS fingerprint")
        store = StageStore(spark, output, "id bigint", thorough)
        schema = "id long, v long"
        return store.complete(
            requested_keys,
            lambda pending: pending.table.selectExpr("id", "-id AS v"),
            schema,
        )

    expected = rows_of(run_stage().rows)
    for path in Path(output).rglob("*.parquet"):
        path.touch()
    assert run_stage().index.where("NOT reused").isEmpty()

    damage(Path(output, "rows"), "v")
    assert rows_of(run_stage().rows) == expected
    damage(Path(output, "rows/run=1"), "v", keep_time=True)
    with pytest.raises(Py4JJavaError, match="checksum"):
        run_stage().rows.collect()
    assert rows_of(run_stage(thorough=True).rows) == expected


def test_new_exposure_reads_and_recomputes_only_nearby_tiles(spark, tmp_path, output):
    upload_store = UploadStore(spark, str(tmp_path / "uploads"), EXPOSURE_SPEC)
    survey_store = SurveyStore(spark, output, BASE_SETTINGS)
    x_by_visit = {1: 49000.3, 2: 50000.3}
    upload_store.load(make_uploads_df(spark, {1: x_by_visit[1]}))
    survey_store.run(upload_store.as_input())
    upload_store.load(make_uploads_df(spark, {2: x_by_visit[2]}))
    # Corrupt the first exposure so that rereading its pixels would fail or change a fingerprint.
    damage(tmp_path / "uploads/current/visit=1", "image")
    for stage_name in ("calibrated", "mosaics", "coadds"):
        damage(Path(output, stage_name, "rows"), "image", keep_time=True)

    survey = survey_store.run(upload_store.as_input())

    assert rows_of(survey.labels.index, "tile_x", "reused") == [
        (191, True),
        (195, False),
    ]
    expected = sky.build_catalog_from_tables(
        make_uploads_df(spark, x_by_visit), f"{output}-fresh", BASE_SETTINGS
    )
    assert_same_rows(survey.sources.rows, expected)


@pytest.mark.parametrize("column", ["data", "origin"])
def test_corrupt_brain_mask_is_recomputed(spark, output, column):
    files = make_raw_df(
        spark,
        "gradient_files",
        phantoms.gradient_files(1, phantoms.format_gradient_files()),
    )
    upload = phantoms.make_volume_upload(
        1, 1, 0, phantoms.make_head_scan((14, 12, 9))[..., 0]
    )
    inputs = load_valid_volumes(
        make_raw_df(spark, "dwi_volumes", [upload])
    ), build_gradient_table(files)
    expected = rows_of(diffusion.update_brain_masks(*inputs, output))
    damage(Path(output, "masks"), column)
    assert rows_of(diffusion.update_brain_masks(*inputs, output)) == expected
