"""Tests for streaming jobs restarted with new input, including recovery from mid-batch failures."""

import os
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from lumatile.cli import main
from lumatile.model import SMALL_PATCHES
from lumatile.operators.mri.gradients import build_gradient_table
from lumatile.sources.fits import write_exposures
from lumatile.sources.store import Table
from lumatile.sources.tables import SCHEMAS
from lumatile.streaming import calibration, intake, mean_b0, running_coadd
from lumatile.streaming.feeds import (
    run_until_caught_up,
    replay_table,
    small_state,
    read_table_stream,
)
from tests.support.compare import get_file_mtimes, rows_of
from tests.support.file_formats import exposure_file, write_files
from tests.support.phantoms import (
    START_TIME,
    make_exposure_upload,
    make_raw_df,
    gradient_files,
    format_gradient_files,
    make_volume_upload,
    make_warp_header,
    make_warp_rows,
)

ONES = np.ones((2, 2, 2))


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to a landing directory and opens a new stream on it."""

    def append_and_read_stream(table: str, rows: list[dict]):
        make_raw_df(spark, table, rows).coalesce(1).write.parquet(
            str(tmp_path / "landing"), "append"
        )
        return read_table_stream(spark, str(tmp_path / "landing"), SCHEMAS[table])

    return append_and_read_stream


@pytest.fixture(params=["before", "after"])
def crash_at_publishing(request, monkeypatch):
    """Return a job runner that injects a failure just before or after `Table.replace_folders`."""
    original_replace_folders = Table.replace_folders

    def inject_failure(*args):
        if request.param == "after":
            original_replace_folders(*args)
        raise InterruptedError

    def run_with_failure(job):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Table, "replace_folders", inject_failure)
            run_until_caught_up(job)

    return run_with_failure


@pytest.mark.parametrize("n_files", [1, 6])
def test_replay_emits_each_row_once_across_multiple_batches(spark, output, n_files):
    batches = []
    spark.range(100, numPartitions=n_files).write.parquet(f"{output}/table")
    writer = replay_table(
        spark, f"{output}/table", "id bigint", f"{output}/feed"
    ).writeStream
    batch_writer = writer.foreachBatch(
        lambda batch_df, _: batches.append(rows_of(batch_df))
    )
    run_until_caught_up(batch_writer.option("checkpointLocation", f"{output}/progress"))
    assert len(batches) == 3 and Path(output, "feed").exists() == (n_files == 1)
    assert sorted(sum(batches, [])) == [(i,) for i in range(100)]


def test_small_state_restores_shuffle_partitions(spark, settings):
    settings("spark.sql.shuffle.partitions", 20000)
    with small_state(spark):
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) <= os.cpu_count()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "20000"


def test_intake_deduplicates_uploads_across_restart(spark, deliver, output):
    def upload(upload_id, ccd, delay_hours, night=0):
        observed_at = START_TIME + timedelta(days=night)
        times = {
            "observed_at": observed_at,
            "uploaded_at": observed_at + timedelta(hours=delay_hours),
        }
        return make_exposure_upload(upload_id, 1, ccd, np.zeros((1, 1)), **times)

    for new_upload in (upload(9, 2, 1, night=900), upload(2, 1, 25)):
        run_until_caught_up(
            intake.track_intake(
                deliver("ccd_exposures", [upload(1, 1, 24), new_upload]), output
            )
        )

    first_row, _ = rows_of(intake.read_intake(spark, output))
    assert first_row == (date(2024, 2, 29), "deep", 2, 1, 1)


def test_running_coadd_applies_retried_batch_exactly_once(
    spark, deliver, output, crash_at_publishing
):
    headers_df = make_raw_df(
        spark,
        "warp_headers",
        [make_warp_header(v, 0, p) for v in (1, 2) for p in (0, 1)],
    )

    def build_job(rows):
        pixels_df = deliver("warp_pixels", rows)
        return running_coadd.maintain_coadd(pixels_df, headers_df, output)

    run_until_caught_up(
        build_job(
            make_warp_rows(1, 0, 0, np.array([[2.0]]))
            + make_warp_rows(1, 0, 1, np.array([[7.0]]))
        )
    )
    neighbour_mtimes = get_file_mtimes(f"{output}/sums/patch=1")
    crash_at_publishing(build_job(make_warp_rows(2, 0, 0, np.array([[4.0]]))))
    run_until_caught_up(build_job([]))

    expected = [(0, 0, 0, 0, 2, 3.0, 0.5), (0, 1, 0, 0, 1, 7.0, 1.0)]
    assert rows_of(running_coadd.read_coadd(spark, output)) == expected
    assert get_file_mtimes(f"{output}/sums/patch=1") == neighbour_mtimes


def test_mean_b0_reflects_replaced_and_invalidated_volumes(
    spark, deliver, output, crash_at_publishing
):
    gradient_rows = [
        row
        for subject in (1, 2, 3)
        for row in gradient_files(subject, format_gradient_files())
    ]
    gradients_df = build_gradient_table(
        make_raw_df(spark, "gradient_files", gradient_rows)
    )

    def build_job(*uploads):
        rows = [
            make_volume_upload(i, subject, vol, ONES * level)
            for i, subject, vol, level in uploads
        ]
        return mean_b0.maintain_mean_b0(
            deliver("dwi_volumes", rows), gradients_df, output
        )

    run_until_caught_up(
        build_job(
            (10, 1, 0, 1), (11, 1, 5, 3), (12, 1, 1, 99), (20, 2, 0, 1), (30, 3, 0, 8)
        )
    )
    unaffected_mtimes = get_file_mtimes(f"{output}/means/subject_id=3")
    crash_at_publishing(
        build_job((13, 1, 0, 7), (9, 1, 5, 50), (11, 1, 5, 3), (21, 2, 0, np.nan))
    )
    run_until_caught_up(build_job())

    means = rows_of(mean_b0.read_means(spark, output), "subject_id", "n_images", "data")
    assert means == [(1, 2, [5.0] * 8), (3, 1, [8.0] * 8)]
    assert get_file_mtimes(f"{output}/means/subject_id=3") == unaffected_mtimes


def test_calibrates_each_file_once_regardless_of_mtime(spark, tmp_path, output):
    def make_uniform_exposure(ccd, level):
        return exposure_file(
            make_exposure_upload(1, 5, ccd, np.zeros((2, 3)), image=[level] * 6)
        )

    landing_dir = write_files(
        tmp_path / "landing zone",
        make_uniform_exposure(1, 10.0) | {"sky/notes.txt": "made up"},
    )
    main(["watch-fits", landing_dir, output, "--once"])
    corrupt_files = dict.fromkeys(make_uniform_exposure(4, 0.0), b"made-up junk")
    write_files(
        Path(landing_dir),
        make_uniform_exposure(2, 20.0)
        | make_uniform_exposure(3, np.nan)
        | corrupt_files,
    )
    os.utime(Path(landing_dir, *make_uniform_exposure(2, 20.0)), (1e9, 1e9))
    main(["watch-fits", landing_dir, output, "--once"])

    assert rows_of(
        calibration.read_report(spark, output), "ccd", "status", "sky_level"
    ) == [
        (1, "ok", 10.0),
        (2, "ok", 20.0),
        (3, "no_clean_pixels", None),
        (4, "unreadable", None),
    ]


def test_stream_reads_only_latest_export(spark, tmp_path, output):
    uploads = [
        make_exposure_upload(visit, visit, 1, np.zeros((4, 4))) for visit in range(5)
    ]
    for export_rows in (uploads, uploads[:2]):
        write_exposures(
            make_raw_df(spark, "ccd_exposures", export_rows),
            export_dir := str(tmp_path / "export"),
        )
    main(["watch-fits", export_dir, output, "--once"])
    assert rows_of(calibration.read_report(spark, output), "visit") == [(0,), (1,)]


def test_running_coadd_writes_small_patches_to_one_file_per_area(
    spark, deliver, output, crash_at_publishing
):
    patches = [*range(20), 100]
    headers_df = make_raw_df(
        spark,
        "warp_headers",
        [make_warp_header(v, 0, p) for v in (1, 2) for p in patches],
    )

    def build_job(rows):
        pixels_df = deliver("warp_pixels", rows)
        return running_coadd.maintain_coadd(
            pixels_df, headers_df, output, SMALL_PATCHES
        )

    run_until_caught_up(
        build_job(
            [
                row
                for py in patches
                for row in make_warp_rows(1, 0, py, np.array([[2.0]]))
            ]
        )
    )
    other_area_mtimes = get_file_mtimes(f"{output}/sums/area=1")
    crash_at_publishing(build_job(make_warp_rows(2, 0, 0, np.array([[4.0]]))))
    run_until_caught_up(build_job([]))

    expected = [
        (0, 0, 0, 0, 2, 3.0, 0.5),
        *((0, py, 0, 0, 1, 2.0, 1.0) for py in patches[1:]),
    ]
    assert rows_of(running_coadd.read_coadd(spark, output)) == expected
    assert len(list(Path(output).glob("sums/*/*.parquet"))) == 2
    assert get_file_mtimes(f"{output}/sums/area=1") == other_area_mtimes
