"""Tests for reading input directories and writing exported files."""

from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from lumatile.functions.paths import subject_path
from lumatile.model import NO_DATA, SUBJECT_KEYS
from lumatile.operators import arrow
from lumatile.operators.sky.exposures import to_image_tiles
from lumatile.plans import loading
from lumatile.plans.exports import export_scans
from lumatile.sources import fits, nifti, text_dumps
from lumatile.sources.files import load_file_table, read_manifest
from lumatile.sources.store import save
from lumatile.sources.tables import read_table
from tests.support.compare import assert_same_rows, get_executed_plan, rows_of
from tests.support.file_formats import AFFINE, decode_fits, decode_nifti, write_files
from tests.support.phantoms import (
    make_exposure_upload,
    make_raw_df,
    make_image_df,
    make_volume_upload,
)


@pytest.mark.parametrize(
    ("table", "job", "key"),
    [
        ("fits_files", loading.ingest_fits, ["file_path"]),
        ("fits_files", loading.catalog_fits, ["file_path"]),
        ("scan_files", loading.ingest_nifti, ["file_path", "vol"]),
        ("scan_files", loading.catalog_nifti, ["file_path"]),
    ],
)
def test_directory_and_table_inputs_give_same_results(
    spark, odd_dir, tmp_path, table, job, key
):
    files_df = read_table(spark, odd_dir, table).where("file_bytes IS NOT NULL")
    input_dir = write_files(
        tmp_path / "an archive", dict(rows_of(files_df, "file_path", "file_bytes"))
    )
    from_dir_df = job(spark, input_dir, str(tmp_path / "a"))
    assert_same_rows(from_dir_df, job(spark, files_df, str(tmp_path / "b")), 0, key)
    assert_same_rows(
        *(
            loading.build_file_inventory(spark, source, source)
            for source in (input_dir, files_df)
        )
    )


def test_unreadable_files_are_quarantined_with_a_reason(spark, odd_dir, output):
    loading.ingest_nifti(spark, read_table(spark, odd_dir, "scan_files"), output)
    rejected_df = spark.read.parquet(f"{output}/volumes/outcome=rejected")
    reasons = dict(rows_of(rejected_df, "file_path", "reason"))
    assert "gzip" in reasons["dmri/2/data.nii.gz"]
    assert "no content" in reasons["dmri/4/data.nii.gz"]
    assert "datatype 8" in reasons["dmri/0/old/data.nii.gz"]


def test_fits_catalog_preserves_extra_keywords(spark, odd_dir, output):
    catalog_df = loading.catalog_fits(
        spark, read_table(spark, odd_dir, "fits_files"), output
    )
    keywords = catalog_df.where("visit = 1 AND ccd = 1").first().keywords
    assert (keywords["SEEING"], keywords["MASK.BZERO"]) == ("1.2", "32768")
    assert len(keywords["HISTORY"].splitlines()) == 80


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", 1000)
    dumps = {
        file_id: [f"{file_id},{i}\r" if i % 7 else "" for i in range(900)]
        for file_id in (9, 10)
    }
    files = {
        f"v2/dump-{file_id}.csv": "\n".join(lines) for file_id, lines in dumps.items()
    }
    input_dir = write_files(tmp_path, files)
    expected = [
        (file_id, i, line)
        for file_id, lines in dumps.items()
        for i, line in enumerate(lines)
    ]
    assert rows_of(text_dumps.read_lines(spark, input_dir, "file_id").table) == expected


def test_rejected_lines_are_quarantined(spark, tmp_path, output):
    files = {"1.csv": "1,1,0,0,5\nx\n1,61,0,0,5\n", "2.csv": "1,1,0,0,6"}
    input_dir = write_files(tmp_path / "in", files)
    assert rows_of(loading.load_ccd_dumps(spark, input_dir, output)) == [
        (1, 1, 0, 0, 6.0, False)
    ]
    rejected_rows = rows_of(spark.read.parquet(f"{output}/rejected_lines"))
    assert rejected_rows == [
        (1, 1, "x", "wrong_field_count"),
        (1, 2, "1,61,0,0,5", "out_of_range"),
    ]


def test_pixel_export_overwrites_previous_output_and_reloads(spark, tmp_path, output):
    for visit in (1, 2):
        upload = make_exposure_upload(
            1, visit, 7, np.zeros((2, 2)), image=[0.0625, -1e-4, None, 0.1875]
        )
        tiles_df = to_image_tiles(make_raw_df(spark, "ccd_exposures", [upload]))
        lines_df = text_dumps.write_ccd_lines(tiles_df, output)

    expected = ["2,7,0,0,0.062", "2,7,0,1,nan", "2,7,1,0,-0.000", "2,7,1,1,0.188"]
    text = "".join(part_file.read_text() for part_file in Path(output).rglob("part-*"))
    assert sorted(text.splitlines()) == expected
    assert [line for (line,) in rows_of(lines_df, "line")] == expected
    assert loading.load_ccd_dumps(spark, output, str(tmp_path / "loaded")).count() == 4


def test_exported_series_are_in_voxel_order_across_part_files(
    spark, output, monkeypatch
):
    monkeypatch.setattr(text_dumps, "VALUES_PER_PART", 25)
    scan = np.arange(360.0).reshape(4, 5, 6, 3)
    images = {(s, 2 * vol): s * scan[..., vol] for s in (1, 2) for vol in range(3)}
    volumes_df = make_image_df(spark, images)

    text_dumps.write_series_lines(volumes_df.withColumn("depth", lit(3)), output)

    part_files = sorted(Path(output, "subject_id=2").rglob("part-*"))
    assert len(part_files) > 1
    exported_values = np.vstack(
        [np.loadtxt(part_file, delimiter=",") for part_file in part_files]
    )
    np.testing.assert_array_equal(exported_values, 2 * scan.reshape(-1, 3))
    loaded_df = loading.load_series_dumps(spark, output, f"{output}-loaded", length=3)
    expected = [
        (s, i, list(s * row))
        for s in (1, 2)
        for i, row in enumerate(scan.reshape(-1, 3))
    ]
    assert rows_of(loaded_df) == expected


def test_fits_export_conforms_to_standard(spark, output):
    planes = {"image": [1.5, None], "variance": [np.nan, 2.0], "mask": [None, 0x18001]}
    upload = make_exposure_upload(
        1, 42, 3, np.zeros((2, 1)), pointing="it's", seeing=None, **planes
    )

    for zero_point in (1.0, 6.123456789012345e10):
        upload["flux_mag0"] = zero_point
        fits.write_exposures(make_raw_df(spark, "ccd_exposures", [upload]), output)

    (path,) = (path for path in Path(output).rglob("*") if path.is_file())
    assert path == Path(output, "sky/0000042/instcal0000042.3.fits")
    content = path.read_bytes()
    assert (
        len(content) % 2880 == 0 and content[:30] == b"SIMPLE  =                    T"
    )
    primary, extensions = decode_fits(content)
    assert (primary["OBJECT"], primary["FLUXMAG0"]) == ("it's", zero_point)
    assert (
        primary["DATE-OBS"] == upload["observed_at"].isoformat()
        and "SEEING" not in primary
    )
    assert {
        name: extensions["IMAGE"][0][name.upper()] for name in upload["wcs"]
    } == upload["wcs"]
    values = [extensions[name][1].ravel() for name in ("IMAGE", "VARIANCE", "MASK")]
    np.testing.assert_array_equal(
        values, [[1.5, np.nan], [np.inf, 2], [NO_DATA, 0x8001]]
    )


@pytest.mark.parametrize(
    "pointing", ["it's é 100%41 & " * 13, "x" * 68, "'" * 35, "pad ", ""]
)
def test_fits_header_strings_round_trip(spark, output, pointing):
    upload = make_exposure_upload(
        1, 1, 1, np.zeros((1, 1)), pointing=pointing, band="g%20&"
    )
    files_df = fits.write_exposures(
        make_raw_df(spark, "ccd_exposures", [upload]), output
    )
    assert rows_of(fits.read_fits_headers(files_df), "pointing", "band") == [
        (pointing, "g%20&")
    ]
    assert (
        next(Path(output).rglob("*.fits"))
        .read_bytes()[:2880]
        .decode("ascii")
        .isprintable()
    )


def test_reexport_marks_stale_files_as_retired(spark, output):
    for ccds in ([1, 2, 3], [2], [1, 2]):
        uploads = [make_exposure_upload(ccd, 1, ccd, np.zeros((1, 1))) for ccd in ccds]
        exported_df = fits.write_exposures(
            make_raw_df(spark, "ccd_exposures", uploads), output
        )
        assert rows_of(load_file_table(spark, output), "file_path") == rows_of(
            exported_df, "file_path"
        )
    retired_df = read_manifest(spark, output).where("retired")
    assert rows_of(retired_df, "file_path") == [("sky/0000001/instcal0000001.3.fits",)]


def test_nifti_export_rejects_oversized_scans_and_writes_valid_scans(spark, output):
    small_volume = np.ones((2, 2, 2))
    uploads = [
        make_volume_upload(-1, 1, 0, np.ones((2, 32768, 2))),
        make_volume_upload(-2, 3, 0, small_volume),
    ]
    uploads += [make_volume_upload(vol, 2, vol, small_volume) for vol in range(32768)]

    files_df = export_scans(make_raw_df(spark, "dwi_volumes", uploads), output)

    assert rows_of(files_df, "file_path") == [("dmri/3/data.nii.gz",)]
    rejected_rows = rows_of(spark.read.parquet(f"{output}/rejected_subjects"))
    assert rejected_rows == [(1, "too_large_for_nifti"), (2, "too_large_for_nifti")]


def test_nifti_export_conforms_to_standard(spark, output):
    scan = np.random.default_rng(0).normal(size=(2, 3, 4, 5)).astype("f4")
    volumes_df = make_image_df(
        spark, {(7, 3 * vol): scan[..., vol] for vol in (4, 1, 0, 3, 2)}, "float"
    )

    path = subject_path("subject_id")
    affine = lit(AFFINE)
    with_depth_df = volumes_df.withColumn("depth", lit(5))
    nifti.write_nifti(with_depth_df, output, SUBJECT_KEYS, path, affine, order="vol")

    header, values = decode_nifti(
        ".nii.gz", Path(output, "dmri/7/data.nii.gz").read_bytes()
    )
    assert (header["rank"], header["datatype"], header["affine"]) == (4, 16, AFFINE)
    np.testing.assert_array_equal(values, scan)


def test_export_is_idempotent_under_task_retries(spark, tmp_path, monkeypatch):
    write_batches = arrow.write_batches

    def write_then_fail_first_attempt(rows, schema):
        yield from write_batches(rows, schema)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    def run_export(output_dir: Path) -> dict:
        uploads = [
            make_exposure_upload(ccd, 1, ccd, np.zeros((3, 3))) for ccd in (1, 2, 3)
        ]
        assert (
            fits.write_exposures(
                make_raw_df(spark, "ccd_exposures", uploads), output_dir
            ).count()
            == 3
        )
        return {
            path.name: path.read_bytes()
            for path in output_dir.rglob("*")
            if path.is_file()
        }

    expected = run_export(tmp_path / "steady")
    monkeypatch.setattr(arrow, "write_batches", write_then_fail_first_attempt)
    assert run_export(tmp_path / "shaky") == expected


def test_writers_refuse_to_overwrite_directory_with_unrelated_files(spark, tmp_path):
    existing_dir = write_files(tmp_path / "theirs", {"notes.txt": "made up"})
    with pytest.raises(FileExistsError):
        save(spark.range(1), existing_dir)
    with pytest.raises(FileExistsError):
        text_dumps.write_ccd_lines(
            to_image_tiles(make_raw_df(spark, "ccd_exposures", [])), existing_dir
        )
    with pytest.raises(FileExistsError):
        fits.write_exposures(make_raw_df(spark, "ccd_exposures", []), existing_dir)
    with pytest.raises(FileExistsError):
        nifti.write_nifti(
            make_image_df(spark, {}),
            existing_dir,
            SUBJECT_KEYS,
            lit("a.nii"),
            lit(AFFINE),
        )
    assert [path.name for path in Path(existing_dir).iterdir()] == ["notes.txt"]


def test_file_listing_is_not_auto_broadcast(spark, tmp_path):
    files_df = load_file_table(spark, write_files(tmp_path, {"a": "made up"}))
    assert "Broadcast" not in get_executed_plan(files_df.join(files_df, "file_path"))
