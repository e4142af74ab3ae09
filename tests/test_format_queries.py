"""Tests comparing the binary format queries with independent reference decoders."""

import re

import numpy as np
import pyarrow as pa
import pytest

from lumatile.model import WCS_FIELDS
from lumatile.operators.sky.exposures import PLANE_COLUMNS
from lumatile.queries import exposures, formats, streams
from lumatile.queries.exposures_sql import (
    CALIBRATE_EXPOSURES,
    SKY_SURVEY_FROM_TABLES,
    SUBTRACTED_PIXELS,
)
from lumatile.queries.inputs_sql import IS_CLEAN_PIXEL
from lumatile.queries.intake_sql import FILE_INVENTORY
from tests.support.compare import assert_same_rows
from tests.support.file_formats import decode_fits, decode_nifti
from tests.support.phantoms import make_exposure_upload, make_wcs
from tests.support.sessions import connect_duckdb, fetch_rows


def finite(value):
    return value if value is not None and np.isfinite(value) else None


def get_typed_header_value(header: dict, keyword: str, expected_type):
    return header[keyword] if isinstance(header.get(keyword), expected_type) else None


@pytest.fixture(scope="session")
def fits_files(duck):
    """Map (visit, ccd) to the upload decoded from its FITS file, or None if unreadable."""
    files_sql = f"FROM ({FILE_INVENTORY}) JOIN fits_files USING (file_path) WHERE kind = 'exposure'"
    uploads = {}
    for upload_id, file in enumerate(fetch_rows(duck, files_sql)):
        key = file["visit"], file["ccd"]
        uploads[key] = None
        if decoded := decode_fits(file["file_bytes"]):
            primary, planes = decoded
            header, image = planes["IMAGE"]
            uploads[key] = {
                "upload_id": upload_id,
                "visit": key[0],
                "ccd": key[1],
                "pointing": get_typed_header_value(primary, "OBJECT", str),
                "band": get_typed_header_value(primary, "FILTER", str),
                "flux_mag0": get_typed_header_value(primary, "FLUXMAG0", int | float),
                "seeing": 1.0,
                "width": image.shape[1],
                "height": image.shape[0],
                "wcs": {
                    name: get_typed_header_value(header, name.upper(), int | float)
                    for name in WCS_FIELDS
                },
                "image": image.ravel(),
                "variance": planes["VARIANCE"][1].ravel(),
                "mask": planes["MASK"][1].astype(int).ravel(),
            }
    return uploads


def run_sql_on_uploads(data_dir: str, uploads: list[dict], sql: str) -> pa.Table:
    connection = connect_duckdb(data_dir)
    connection.register("decoded", pa.Table.from_pylist(uploads))
    cast_sql = "SELECT * REPLACE (ccd::INT AS ccd) FROM decoded"
    connection.execute(f"CREATE OR REPLACE VIEW ccd_exposures AS {cast_sql}")
    return connection.sql(sql).to_arrow_table()


def test_fits_ingest(spark, data_dir, fits_files):
    expected = [
        (
            *key,
            i % upload["width"],
            i // upload["width"],
            finite(v),
            finite(variance),
            mask,
        )
        for key, upload in fits_files.items()
        if upload
        for i, (v, variance, mask) in enumerate(
            zip(upload["image"], upload["variance"], upload["mask"], strict=True)
        )
    ]
    assert_same_rows(formats.fits_ingest(spark, data_dir), expected, 0)


def test_fits_header_catalog(spark, data_dir, fits_files):
    header_fields = ["pointing", "band", "flux_mag0", "width", "height"]
    expected = [
        (
            (*key, True, *map(upload.get, header_fields), *upload["wcs"].values())
            if upload
            else (*key, False, *[None] * 13)
        )
        for key, upload in fits_files.items()
    ]
    assert_same_rows(formats.fits_header_catalog(spark, data_dir), expected, 0)


def test_sources_from_fits_files(spark, data_dir, fits_files):
    uploads = list(filter(None, fits_files.values()))
    expected = run_sql_on_uploads(data_dir, uploads, SKY_SURVEY_FROM_TABLES)
    assert expected.num_rows
    assert_same_rows(exposures.sky_survey_from_files(spark, data_dir), expected, 1e-4)


def test_stream_fits_calibration(spark, data_dir, fits_files):
    valid_header = {"wcs": make_wcs(0, 0), "flux_mag0": 1.0}
    stats_sql = f"""SELECT visit, ccd, count(*) FILTER ({IS_CLEAN_PIXEL}), avg(background),
                         sqrt(avg(v * v) FILTER ({IS_CLEAN_PIXEL}))
                  FROM ({SUBTRACTED_PIXELS}) GROUP BY ALL"""
    uploads = [upload | valid_header for upload in fits_files.values() if upload]
    rows = [
        list(row.values())
        for row in run_sql_on_uploads(data_dir, uploads, stats_sql).to_pylist()
    ]
    ok_results = {(visit, ccd): ("ok", *stats) for visit, ccd, *stats in rows}
    expected = [
        (
            *key,
            *ok_results.get(
                key, ("no_clean_pixels" if upload else "unreadable", None, None, None)
            ),
        )
        for key, upload in fits_files.items()
    ]
    assert_same_rows(streams.stream_fits_calibration(spark, data_dir), expected)


@pytest.fixture(scope="session")
def nifti_files(duck):
    files = fetch_rows(duck, "FROM scan_files")
    return {
        f["file_path"]: decode_nifti(f["file_path"], f["file_bytes"]) for f in files
    }


def test_nifti_ingest(spark, data_dir, nifti_files):
    expected = [
        (path, vol, x, y, z, finite(v))
        for path, (_, values) in nifti_files.items()
        if values is not None
        for (x, y, z, vol), v in np.ndenumerate(values)
    ]
    assert_same_rows(formats.nifti_ingest(spark, data_dir), expected, 0)


def test_nifti_header_catalog(spark, data_dir, nifti_files):
    expected = []
    for path, (header, _) in nifti_files.items():
        if header:
            geometry = [None] * 4
            if header["affine"] and np.isfinite(header["affine"]).all():
                affine = np.reshape(header["affine"], (3, 4))
                centre = [*((n - 1) / 2 for n in header["shape"][:3]), 1]
                geometry = [abs(np.linalg.det(affine[:, :3])), *affine @ centre]
            encoding = header["datatype"], header["order"] == ">"
            expected.append((path, *header["shape"], *encoding, *geometry))
    assert_same_rows(formats.nifti_header_catalog(spark, data_dir), expected)


@pytest.fixture(scope="session")
def planes(duck):
    """Decode the latest dump per (visit, ccd, plane) into a 2D array, skipping invalid dumps."""
    number_pattern = re.compile(rb"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
    dumps = fetch_rows(duck, "FROM plane_dumps ORDER BY dump_id")
    valid_planes = {}
    for key, dump in {(d["visit"], d["ccd"], d["plane"]): d for d in dumps}.items():
        payload, width, values = dump["payload"], dump["width"], []
        if payload is not None and dump["codec"] == "f32le" and len(payload) % 4 == 0:
            values = np.frombuffer(payload, "<f4").tolist()
        if payload is not None and dump["codec"] == "text":
            lines = [
                line.strip(b" \t\r")
                for line in payload.removesuffix(b"\n").split(b"\n")
            ]
            values = [
                float(line) if number_pattern.fullmatch(line) else None
                for line in lines
            ]
        if width > 0 and len(values) == width * dump["height"] > 0:
            valid_planes[key] = np.array([finite(v) for v in values], object).reshape(
                -1, width
            )
    return valid_planes


def test_flat_plane_load(spark, data_dir, planes):
    expected = [
        (*key, x, y, v)
        for key, plane in planes.items()
        for (y, x), v in np.ndenumerate(plane)
    ]
    assert_same_rows(formats.flat_plane_load(spark, data_dir), expected, 0)


@pytest.fixture(scope="session")
def zipped(planes):
    """Build an upload for each exposure with image, variance and mask planes of the same shape."""
    uploads = []
    for visit, ccd in {key[:2] for key in planes}:
        image, variance, flags = (
            planes.get((visit, ccd, name), np.empty(0)) for name in PLANE_COLUMNS
        )
        if image.size and image.shape == variance.shape == flags.shape:
            is_uint16 = [
                m is not None and m % 1 == 0 and 0 <= m < 2**16 for m in flags.flat
            ]
            mask = [
                int(m) if is_valid else None
                for m, is_valid in zip(flags.flat, is_uint16, strict=True)
            ]
            values = {
                "image": list(image.flat),
                "variance": list(variance.flat),
                "mask": mask,
            }
            base_upload = make_exposure_upload(
                len(uploads), visit, ccd, np.zeros(image.shape)
            )
            uploads.append(base_upload | values)
    return uploads


def test_zip_planes(spark, data_dir, zipped):
    expected = []
    for upload in zipped:
        for i, (v, variance, mask) in enumerate(
            zip(*map(upload.get, PLANE_COLUMNS), strict=True)
        ):
            y, x = divmod(i, upload["width"])
            is_good = None not in (v, variance, mask) and variance > 0 and not mask & 17
            expected.append(
                (upload["visit"], upload["ccd"], x, y, v, variance, mask, is_good)
            )
    assert_same_rows(formats.zip_planes(spark, data_dir), expected, 0)


def test_plane_dump_calibration_matches_upload_calibration(spark, data_dir, zipped):
    report_df = exposures.calibrate_dumped_planes(spark, data_dir)
    complete_df = report_df.where("status IN ('ok', 'no_clean_pixels')")
    assert_same_rows(
        complete_df, run_sql_on_uploads(data_dir, zipped, CALIBRATE_EXPOSURES)
    )
