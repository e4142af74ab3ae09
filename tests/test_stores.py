"""Tests for incremental updates: upload stores, resumable mask jobs and coadd refreshes."""

from pathlib import Path

import numpy as np
import pytest

from lumatile.model import SMALL_PATCHES
from lumatile.operators.mri.gradients import build_gradient_table
from lumatile.operators.mri.volumes import load_valid_volumes
from lumatile.plans import coadds, diffusion
from lumatile.plans.uploads import EXPOSURE_SPEC, VOLUME_SPEC, UploadStore
from lumatile.queries import intake_sql
from lumatile.sources.store import Table, prefilter_by_keys
from lumatile.sources.tables import read_table
from tests.support.compare import (
    assert_same_rows,
    get_executed_plan,
    get_file_mtimes,
    rows_of,
)
from tests.support.phantoms import (
    make_raw_df,
    gradient_files,
    format_gradient_files,
    make_head_scan,
    make_volume_upload,
    make_warp_header,
    make_warp_rows,
)
from tests.support.sessions import connect_duckdb

SMALL = np.ones((2, 2, 2))
LARGE = np.ones((3, 2, 2))


@pytest.mark.parametrize(
    ("kind", "table", "sql"),
    [
        (VOLUME_SPEC, "dwi_volumes", intake_sql.VOLUME_INGEST),
        (EXPOSURE_SPEC, "ccd_exposures", intake_sql.EXPOSURE_INGEST),
    ],
    ids=["volumes", "exposures"],
)
def test_overlapping_batches_match_single_load(
    spark, odd_dir, output, kind, table, sql
):
    uploads = read_table(spark, odd_dir, table)
    store = UploadStore(spark, output, kind)
    store.load(uploads.where("upload_id % 3 != 1"))
    store.load(uploads.where("upload_id % 3 != 2"))

    expected = connect_duckdb(odd_dir).sql(sql).to_arrow_table()
    assert_same_rows(store.statuses(), expected)
    statuses = {row["upload_id"]: row["status"] for row in expected.to_pylist()}
    current_ids = sorted((i,) for i, status in statuses.items() if status == "kept")
    assert rows_of(store.current(), "upload_id") == current_ids
    invalid = {
        (i, status)
        for i, status in statuses.items()
        if status not in ("kept", "superseded")
    }
    assert invalid <= set(rows_of(store.quarantine(), "upload_id", "status"))

    mtimes_before = get_file_mtimes(output)
    store.load(uploads)
    assert get_file_mtimes(output) == mtimes_before


def test_invalid_upload_retracts_volume_and_can_restore_quarantined_one(spark, output):
    store = UploadStore(spark, output, VOLUME_SPEC)
    first_batch = [
        (1, 1, 0, SMALL),
        (2, 1, 1, LARGE * 5),
        (3, 2, 0, SMALL),
        (4, 3, 0, SMALL),
    ]
    store.load(
        make_raw_df(
            spark,
            "dwi_volumes",
            [make_volume_upload(*upload) for upload in first_batch],
        )
    )
    assert rows_of(store.quarantine(), "upload_id", "status") == [(2, "odd_shape")]
    unaffected_mtimes = get_file_mtimes(f"{output}/current/subject_id=3")

    invalid_uploads = [
        make_volume_upload(4 + subject, subject, 0, SMALL, voxels=None)
        for subject in (1, 2)
    ]
    store.load(make_raw_df(spark, "dwi_volumes", invalid_uploads))

    assert rows_of(store.current(), "upload_id", "voxels") == [
        (2, [5.0] * 12),
        (4, [1.0] * 8),
    ]
    assert get_file_mtimes(f"{output}/current/subject_id=3") == unaffected_mtimes


def test_load_interrupted_before_ledger_write_can_be_retried(
    spark, output, monkeypatch
):
    uploads = [make_volume_upload(1, 1, 0, SMALL), make_volume_upload(2, 1, 1, LARGE)]
    store = UploadStore(spark, output, VOLUME_SPEC)
    batch_df = make_raw_df(spark, "dwi_volumes", uploads * 2)
    original_append = Table.append

    def fail_on_ledger_append(table, df):
        if table.path.endswith("ledger"):
            raise InterruptedError
        original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", fail_on_ledger_append)
        store.load(batch_df)
    store.load(batch_df)

    assert rows_of(store.current(), "upload_id") == [(1,)]
    assert rows_of(store.quarantine(), "upload_id") == [(2,)]


def test_resume_recomputes_only_missing_or_partially_written_masks(
    spark, odd_dir, output
):
    uploads = read_table(spark, odd_dir, "dwi_volumes")
    files = read_table(spark, odd_dir, "gradient_files")
    masks = diffusion.store_brain_masks(uploads, files, output)
    expected = rows_of(masks)
    first_tile = masks.where("subject_id = 2 AND origin[0] = 0")
    reasons = dict(spark.read.parquet(f"{output}/rejected_subjects").collect())
    expected_reasons = {
        5: "no_gradient_files",
        -6: "no_b0_volume",
        8: "no_usable_volume",
        10: "no_bvecs",
    }
    assert expected_reasons.items() <= reasons.items()

    Table(spark, f"{output}/masks", diffusion.MASK_LAYOUT).replace_folders(first_tile)
    (truncated_file,) = Path(output, "masks/subject_id=7").glob("*.parquet")
    truncated_file.write_bytes(truncated_file.read_bytes()[:200])
    unaffected_mtimes = get_file_mtimes(f"{output}/masks/subject_id=3")
    inputs = load_valid_volumes(uploads), build_gradient_table(files)

    report = diffusion.update_brain_masks(*inputs, output)

    reused = dict(rows_of(report, "subject_id", "reused"))
    assert reused == {1: True, 2: False, 3: True, 4: True, 7: False}
    assert rows_of(spark.read.parquet(f"{output}/masks"), *masks.columns) == expected
    assert get_file_mtimes(f"{output}/masks/subject_id=3") == unaffected_mtimes
    mtimes_before = get_file_mtimes(output)
    assert all(
        row.reused for row in diffusion.update_brain_masks(*inputs, output).collect()
    )
    assert get_file_mtimes(output) == mtimes_before


def test_mask_is_recomputed_when_scan_is_replaced(spark, output):
    files = [
        row
        for subject in (1, 2)
        for row in gradient_files(subject, format_gradient_files())
    ]
    gradients = build_gradient_table(make_raw_df(spark, "gradient_files", files))
    scan = make_head_scan((14, 12, 9))

    def update_masks(*images):
        uploads = [
            make_volume_upload(i, i, 0, image) for i, image in enumerate(images, 1)
        ]
        volumes = load_valid_volumes(make_raw_df(spark, "dwi_volumes", uploads))
        report = diffusion.update_brain_masks(volumes, gradients, output)
        return rows_of(report, "reused", "n_inside")

    (_, n_inside), _ = update_masks(scan[..., 0], scan[..., 0])
    assert n_inside and update_masks(scan[..., 0], np.ones((14, 12, 9))) == [
        (False, 0),
        (True, n_inside),
    ]


def test_load_does_not_read_partitions_of_other_subjects(spark, output):
    def make_batch(subject: int):
        images = enumerate([SMALL, LARGE])
        uploads = [
            make_volume_upload(2 * subject + vol, subject, vol, image)
            for vol, image in images
        ]
        return make_raw_df(spark, "dwi_volumes", uploads)

    store = UploadStore(spark, output, VOLUME_SPEC)
    store.load(make_batch(1))
    for path in Path(output).rglob("*.parquet"):
        path.write_bytes(b"corrupted for the test")
    store.load(make_batch(2))
    assert rows_of(
        store.quarantine(spark.range(2, 3).toDF("subject_id")), "upload_id"
    ) == [(5,)]


def test_refresh_rewrites_only_affected_patches(spark, output):
    rng = np.random.default_rng(0)
    sky_map = SMALL_PATCHES
    warps = [(1, 0, 0), (1, 1, 0), (2, 1, 0), (2, 2, 0), (3, 0, 0)]
    rows = [
        row
        for warp in warps
        for row in make_warp_rows(*warp, rng.normal(size=(3, 3)), warp[0])
    ]
    pixels = make_raw_df(spark, "warp_pixels", rows)
    header_rows = [
        make_warp_header(*warp, flux_mag0=3e10 * (3 - warp[0])) for warp in warps
    ]
    headers = make_raw_df(spark, "warp_headers", header_rows)
    store = coadds.CoaddStore(spark, output)

    assert store.refresh(pixels, headers.where("visit = 1")) == 2
    unaffected_mtimes = [
        get_file_mtimes(f"{output}/{table}/patch=0") for table in ("coadd", "inputs")
    ]
    assert store.refresh(pixels, headers.where("visit > 1")) == 2

    assert [
        get_file_mtimes(f"{output}/{table}/patch=0") for table in ("coadd", "inputs")
    ] == unaffected_mtimes
    assert_same_rows(
        store.coadd(),
        coadds.build_weighted_coadd(pixels, headers, sky_map, f"{output}-whole"),
    )
    rejected_warps = spark.read.parquet(f"{output}-whole/left_out_warps")
    assert rows_of(rejected_warps) == [(3, 0, 0, "bad_zero_point")]
    mtimes_before = get_file_mtimes(output)
    assert store.refresh(pixels, headers) == 0
    assert get_file_mtimes(output) == mtimes_before


def test_jobs_accept_store_in_place_of_raw_uploads(spark, odd_dir, output):
    uploads = read_table(spark, odd_dir, "dwi_volumes")
    store = UploadStore(spark, output, VOLUME_SPEC)
    store.load(uploads)
    assert_same_rows(
        load_valid_volumes(store.as_input()).load(), load_valid_volumes(uploads).load()
    )


def test_small_patches_share_files_and_only_affected_patches_are_written(
    spark, output, monkeypatch
):
    rng = np.random.default_rng(0)
    original_append = Table.append
    warps = [*((1, px, 0) for px in range(30)), (2, 1, 0), (2, 30, 0)]
    rows = [
        row for warp in warps for row in make_warp_rows(*warp, rng.normal(size=(2, 2)))
    ]
    pixels = make_raw_df(spark, "warp_pixels", rows)
    headers = make_raw_df(
        spark, "warp_headers", [make_warp_header(*warp) for warp in warps]
    )
    store = coadds.CoaddStore(spark, output, SMALL_PATCHES)
    assert store.refresh(pixels, headers.where("visit = 1")) == 30
    initial_mtimes = {
        p: t
        for p, t in get_file_mtimes(f"{output}/coadd").items()
        if p.suffix == ".parquet"
    }
    assert len(initial_mtimes) == 1

    def fail_after_append(*args):
        original_append(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", fail_after_append)
        store.refresh(pixels, headers)
    assert store.refresh(pixels, headers) == 2

    assert initial_mtimes.items() <= (mtimes_before := get_file_mtimes(output)).items()
    later_builds = spark.read.parquet(f"{output}/coadd").where("build > 1")
    assert rows_of(later_builds.select("px").distinct()) == [(1,), (30,)]
    full_rebuild = coadds.build_weighted_coadd(
        pixels, headers, SMALL_PATCHES, f"{output}-whole"
    )
    assert_same_rows(store.coadd(), full_rebuild)
    assert (
        store.refresh(pixels, headers) == 0 and get_file_mtimes(output) == mtimes_before
    )


def test_prefilter_uses_range_predicates_for_many_keys(spark):
    df = spark.range(5000)
    keys_df = df.where("id % 1000 < 100 AND id % 2 = 0")
    filtered_df = prefilter_by_keys(df, keys_df, ["id"])
    assert "INSET" not in get_executed_plan(filtered_df)
    assert (
        set(rows_of(keys_df))
        <= set(rows_of(filtered_df))
        <= set(rows_of(df.where("id % 1000 < 100")))
    )
