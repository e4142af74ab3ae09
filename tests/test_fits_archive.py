"""Tests for querying a directory of FITS exposures in place and detecting dead sensor columns."""

import re
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import datasource as source
from pyspark.sql.functions import spark_partition_id

from lumatile.cli import main
from lumatile.model import BAD, NOT_GOOD_MASK
from lumatile.operators.sky.defects import compute_column_health
from lumatile.sources import fits
from lumatile.sources.files import open_file, unpack_files
from lumatile.sources.fits_archive import FitsReader, open_exposures
from lumatile.sources.tables import read_table
from tests.support.compare import assert_same_rows, rows_of
from tests.support.file_formats import decode_fits, exposure_file, write_files
from tests.support.phantoms import make_exposure_upload, collect_images
from tests.support.sessions import fetch_rows

SHAPE = 50, 20
# Sensor columns flagged as bad in the test data, keyed by (visit, ccd).
DEAD_COLUMNS = {(1, 1): [3], (2, 1): [3, 17], (3, 1): [17], (3, 2): []}
EXPOSURE_PATH_PATTERN = r"sky/(\d{7}|[1-9]\d{7,17})/instcal\1\.([1-9]|[1-5]\d|60)\.fits"


def make_upload(visit: int, ccd: int) -> dict:
    mask = np.zeros(SHAPE, int)
    mask[:, DEAD_COLUMNS[visit, ccd]] = BAD
    overrides = {"mask": mask.ravel().tolist(), "seeing": float(visit)}
    return make_exposure_upload(
        10 * visit + ccd, visit, ccd, np.zeros(SHAPE), **overrides
    )


@pytest.fixture
def folder(tmp_path):
    files = {
        path: data
        for key in DEAD_COLUMNS
        for path, data in exposure_file(make_upload(*key)).items()
    }
    valid_bytes = files["sky/0000001/instcal0000001.1.fits"]
    # Deliberately invalid: a truncated file, and a copy whose name does not match the exposure pattern.
    files["sky/0000001/instcal0000001.2.fits"] = valid_bytes[:-3000]
    files["sky/0000001/instcal0000001.3.fits.tmp"] = valid_bytes
    return write_files(tmp_path / "an archive", files)


def test_column_health_matches_whole_file_reference(spark, data_dir, duck, output):
    visits_by_column = defaultdict(list)
    for file in fetch_rows(duck, "FROM fits_files"):
        path_match = re.fullmatch(EXPOSURE_PATH_PATTERN, file["file_path"], re.ASCII)
        if path_match and (decoded := decode_fits(file["file_bytes"])):
            image, variance, mask = (
                decoded[1][name][1] for name in ("IMAGE", "VARIANCE", "MASK")
            )
            is_valid = np.isfinite(image) & np.isfinite(variance) & (variance > 0)
            for x, is_good in enumerate(
                np.transpose(is_valid & (mask.astype(int) & NOT_GOOD_MASK == 0))
            ):
                visits_by_column[int(path_match[2]), image.shape[1], x].append(
                    (int(path_match[1]), is_good)
                )
    expected = []
    for key, visits in visits_by_column.items():
        dead_visits = [visit for visit, is_good in visits if is_good.mean() < 0.5]
        latest_visit = max(visit for visit, _ in visits)
        good_masks = [is_good for _, is_good in visits]
        stats = (
            len(visits),
            len(dead_visits),
            min(dead_visits, default=None),
            latest_visit in dead_visits,
        )
        expected.append((*key, *stats, np.concatenate(good_masks).mean()))

    unpack_files(read_table(spark, data_dir, "fits_files"), output)

    assert expected
    assert_same_rows(
        compute_column_health(open_exposures(spark, output, side=24)), expected
    )


def test_cli_detects_injected_dead_columns(spark, folder, output):
    main(["dead-columns", folder, output])
    dead_columns_df = (
        spark.read.parquet(f"{output}/sensor_columns")
        .where("n_dead > 0")
        .drop("good_share")
    )
    assert rows_of(dead_columns_df) == [
        (1, 20, 3, 3, 2, 1, False),
        (1, 20, 17, 3, 2, 2, True),
    ]


@pytest.mark.parametrize(
    ("filters", "n_files", "n_rows"),
    [
        ([], 5, 200),
        ([source.EqualTo(("visit",), 3)], 2, 100),
        ([source.In(("visit",), (2, 3, 8)), source.LessThan(("ccd",), 2)], 2, 100),
        ([source.LessThan(("seeing",), 1.5)], 5, 50),
        ([source.IsNotNull(("band",))], 5, 0),
        (
            [
                source.LessThanOrEqual(("y0",), 20),
                source.GreaterThanOrEqual(("y1",), 20),
            ],
            5,
            64,
        ),
    ],
)
def test_filter_pushdown_skips_files_and_rows(
    folder, monkeypatch, filters, n_files, n_rows
):
    opened_files = []
    rows_read = []
    original_read_plane = fits._read_plane
    monkeypatch.setattr(
        fits, "open_file", lambda file: opened_files.append(file) or open_file(file)
    )
    monkeypatch.setattr(
        fits,
        "_read_plane",
        lambda *args: rows_read.extend(args[-1]) or original_read_plane(*args),
    )
    reader = FitsReader(
        {"path": Path(folder).as_uri(), "side": 16}, pa.schema({"y0": pa.int32()})
    )
    reader.pushFilters(filters)
    for partition in reader.partitions():
        list(reader.read(partition))
    assert (len(opened_files), len(rows_read)) == (n_files, 3 * n_rows)


def test_single_file_is_split_across_partitions(spark, folder):
    tiles_df = open_exposures(spark, folder, side=8, split_bytes=5000).where(
        "visit = 2"
    )
    for plane in ("image", "variance", "mask"):
        expected = np.float32(make_upload(2, 1)[plane]).reshape(SHAPE)
        np.testing.assert_array_equal(
            collect_images(tiles_df, plane=plane)[()], expected
        )
    partition_ids = rows_of(tiles_df.select(spark_partition_id()))
    assert len(partition_ids) == 7 * 3 and len(set(partition_ids)) >= 4


def test_filter_pushdown_and_dataframe_reuse_do_not_drop_rows(spark, folder):
    tiles_df = open_exposures(spark, folder, side=16)
    in_memory_df = spark.createDataFrame(tiles_df.toArrow())
    conditions = [
        "seeing < double('nan') AND x1 >= 16",
        "band IS NULL AND wcs IS NOT NULL AND wcs.crpix1 = 1 AND visit != 2",
        "(visit = 1 OR ccd = 2) AND shape = array(2, 4) AND image IS NOT NULL",
    ]

    def collect_filtered(df):
        first, second, third = (df.where(condition) for condition in conditions)
        return rows_of(first.union(second).union(third), "visit", "ccd", "x0", "y0")

    assert (
        collect_filtered(tiles_df) == collect_filtered(in_memory_df)
        and len(collect_filtered(in_memory_df)) == 16 + 24 + 2
    )
    assert tiles_df.where(conditions[0]).count() == 16
