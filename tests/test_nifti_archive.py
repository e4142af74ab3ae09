"""Tests for querying a directory of NIfTI files in place."""

import gzip
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import datasource as source
from pyspark.sql.functions import spark_partition_id

from lumatile.operators.mri.volumes import compute_head_positions
from lumatile.sources import nifti
from lumatile.sources.files import open_file, unpack_files
from lumatile.sources.nifti_archive import NiftiReader, open_archive
from lumatile.sources.tables import read_table
from tests.support.compare import assert_same_rows, rows_of
from tests.support.file_formats import decode_nifti, encode_nifti, write_files
from tests.support.phantoms import collect_images
from tests.support.sessions import fetch_rows

SCAN = np.arange(3 * 4 * 2 * 10.0).reshape(3, 4, 2, 10)
UNCOMPRESSED_NIFTI = encode_nifti(SCAN)
FILES = {
    "dmri/1/data.nii": UNCOMPRESSED_NIFTI,
    "dmri/2/data.nii.gz": gzip.compress(UNCOMPRESSED_NIFTI),
    "dmri/2/localizer.nii": encode_nifti(SCAN[..., 0]),
    "dmri/3/data.nii": UNCOMPRESSED_NIFTI[:-1],
    "dmri/03/data.nii": UNCOMPRESSED_NIFTI,
    "dmri/1/old/_data.nii": UNCOMPRESSED_NIFTI,
}
SUBJECT_ID_BY_PATH = dict(zip(FILES, (1, 2, 2, 3, None, None), strict=True))


@pytest.fixture
def folder(tmp_path):
    return write_files(
        tmp_path / "an archive", FILES | {"dmri/1/bvals": "0", "empty.nii": b""}
    )


def test_head_position_report_includes_all_readable_volumes(
    spark, data_dir, duck, output
):
    expected = []
    for file in fetch_rows(duck, "FROM scan_files"):
        _, scan = decode_nifti(file["file_path"], file["file_bytes"])
        subject_match = re.fullmatch(
            r"dmri/(0|[1-9][0-9]{0,17})/[^/]+", file["file_path"]
        )
        for vol, values in enumerate([] if scan is None else np.moveaxis(scan, 3, 0)):
            finite = values[np.isfinite(values)]
            coords = np.argwhere(np.isfinite(values))
            weights = np.maximum(finite, 0)
            centroid = np.average(coords, 0, weights) if weights.any() else [None] * 3
            keys = (
                file["file_path"],
                vol,
                subject_match and int(subject_match[1]),
                *values.shape,
            )
            expected.append(
                (*keys, finite.size, finite.mean() if finite.size else None, *centroid)
            )

    unpack_files(read_table(spark, data_dir, "scan_files"), output)
    report = compute_head_positions(
        open_archive(spark, output), ["file_path", "vol", "subject_id"]
    )

    assert expected
    assert_same_rows(report, expected)


@pytest.mark.parametrize(
    ("filters", "subjects"),
    [
        ([source.EqualTo(("subject_id",), 2)], {2}),
        ([source.In(("subject_id",), (1, 9, None))], {1}),
        (
            [source.GreaterThan(("subject_id",), 1), source.LessThan(("vol",), 1)],
            {2, 3},
        ),
        ([source.Not(source.EqualTo(("subject_id",), 2))], {1, 3}),
        ([source.Not(source.EqualNullSafe(("subject_id",), 2))], {1, 3, None}),
        ([source.IsNull(("subject_id",))], {None}),
        ([source.StringStartsWith(("file_path",), "dmri/2/")], {2}),
        ([source.EqualTo(("n_vols",), 1)], {1, 2, 3, None}),
    ],
)
def test_filter_pushdown_prunes_files(folder, monkeypatch, filters, subjects):
    opened_paths = set()
    monkeypatch.setattr(
        nifti, "open_file", lambda f: opened_paths.add(f.file_path) or open_file(f)
    )
    reader = NiftiReader(
        {"path": Path(folder).as_uri()}, pa.schema({"vol": pa.int32()})
    )
    reader.pushFilters(filters)
    partitions = reader.partitions()
    assert not opened_paths
    for partition in partitions:
        list(reader.read(partition))
    assert opened_paths == {
        path for path, subject in SUBJECT_ID_BY_PATH.items() if subject in subjects
    }


def test_subject_filter_ignores_missing_files_of_other_subjects(spark, folder):
    archive = open_archive(spark, folder)
    assert archive.count() == 41
    filtered_df = archive.where("subject_id IN (2, 5) AND vol BETWEEN 8 AND 20").select(
        "vol"
    )
    planned_rdd = filtered_df.rdd
    # These files are moved after being listed, so opening any of them would fail the query.
    Path(folder, "dmri/1").rename(Path(folder, "dmri/elsewhere"))
    assert sorted(planned_rdd.collect()) == [(8,), (9,)]


def test_uncompressed_file_is_split_across_partitions(spark, folder):
    volumes = open_archive(spark, folder, split_bytes=250).where("subject_id = 1")
    images_by_vol = collect_images(volumes, "vol")
    np.testing.assert_array_equal(
        [images_by_vol[vol,] for vol in range(10)], np.moveaxis(SCAN, 3, 0)
    )
    partition_ids = rows_of(volumes.select(spark_partition_id()))
    assert len(partition_ids) == 10 and len(set(partition_ids)) >= 4


def test_reusing_archive_with_different_filters_loses_no_rows(spark, folder):
    archive = open_archive(spark, folder)
    assert archive.where("subject_id = 9").isEmpty()
    assert archive.count() == 41
    union_df = archive.where("subject_id = 1").union(
        archive.where("subject_id = 2 AND vol = 0")
    )
    assert rows_of(union_df.groupBy("subject_id").count()) == [(1, 10), (2, 2)]


def test_stale_files_and_unsafe_paths_are_skipped(spark, tmp_path):
    folder = str(tmp_path / "inner")
    schema = "file_path string, file_bytes binary"
    unpack_files(
        spark.createDataFrame([("old.nii", UNCOMPRESSED_NIFTI)], schema), folder
    )
    paths = ["new.nii", "../out.nii", f"{tmp_path}/absolute.nii", "a//b.nii"]
    unpack_files(
        spark.createDataFrame([(path, UNCOMPRESSED_NIFTI) for path in paths], schema),
        folder,
    )
    assert rows_of(open_archive(spark, folder).select("file_path").distinct()) == [
        ("new.nii",)
    ]
    assert sorted(path.name for path in tmp_path.rglob("*.nii")) == [
        "new.nii",
        "old.nii",
    ]
