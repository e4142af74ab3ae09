"""Reading and writing FITS, NIfTI, CSV and raw plane dumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lumatile.functions.indexing import components
from lumatile.functions.pixels import is_good
from lumatile.model import EXPOSURE, SUBJECT_KEYS, XYZ
from lumatile.operators.sky.exposures import (
    PLANE_COLUMNS,
    SIZE_COLUMNS,
    exposures_to_cells,
    to_image_tiles,
)
from lumatile.operators.tiles import to_cells
from lumatile.plans import loading
from lumatile.plans.exports import export_scans
from lumatile.queries.inputs import read_exposures, read_volumes
from lumatile.session import new_work_folder
from lumatile.sources import fits, nifti, text_dumps
from lumatile.sources.tables import read_table


def fits_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the readable FITS exposures and return each pixel's value, variance and mask."""
    files = read_table(spark, data_dir, "fits_files")
    return exposures_to_cells(
        loading.ingest_fits(spark, files, new_work_folder(spark, "fits"))
    )


def fits_header_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, pointing, zero point and WCS of each FITS exposure, using only headers."""
    files = read_table(spark, data_dir, "fits_files")
    catalog = loading.catalog_fits(spark, files, new_work_folder(spark, "fits"))
    header_cols = ["pointing", "band", "flux_mag0", "width", "height", "wcs.*"]
    return catalog.selectExpr(*EXPOSURE, "reason IS NULL AS readable", *header_cols)


def fits_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each valid exposure to FITS, then read it back and return a summary with checksums."""
    files = fits.write_exposures(
        read_exposures(spark, data_dir), new_work_folder(spark, "fits")
    )
    pixels = exposures_to_cells(fits.read_fits(files), "file_path", *SIZE_COLUMNS)
    checksums = [
        expr(
            f"sum((double(y) * width + x + 1) * coalesce({value_col}, 0)) AS {plane}_checksum"
        )
        for plane, value_col in zip(
            PLANE_COLUMNS, ["v", "variance", "mask"], strict=True
        )
    ]
    n_nan = expr("count_if(v IS NULL) AS n_nan")
    return pixels.groupBy(*EXPOSURE, "file_path", *SIZE_COLUMNS).agg(n_nan, *checksums)


def nifti_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the readable 3-D and 4-D NIfTI files and return one row per voxel per volume."""
    files = read_table(spark, data_dir, "scan_files")
    volumes = loading.ingest_nifti(spark, files, new_work_folder(spark, "nifti"))
    return to_cells(volumes, ["file_path", "vol"], XYZ, v="data")


def nifti_header_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each NIfTI file's shape, data type, voxel volume and centre in world coordinates."""
    files = read_table(spark, data_dir, "scan_files")
    return loading.catalog_nifti(spark, files, new_work_folder(spark, "nifti")).drop(
        "affine"
    )


def nifti_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each subject's valid volumes to one 4-D file, then read it back and checksum it."""
    files = export_scans(
        read_table(spark, data_dir, "dwi_volumes"), new_work_folder(spark, "nifti")
    )
    file_keys = [*SUBJECT_KEYS, "file_path"]
    size_cols = ["nx", "ny", "nz"]
    reloaded = nifti.read_nifti(files, file_keys).select(
        "*", *components("extent", size_cols)
    )
    cells = to_cells(reloaded, [*file_keys, *size_cols, "n_vols", "vol"], XYZ, v="data")
    flat_index = "((bigint(vol) * nz + z) * ny + y) * nx + x"
    checksum = expr(f"sum(({flat_index} + 1) * v) AS checksum")
    return cells.groupBy(*file_keys, *size_cols, "n_vols").agg(checksum)


def ccd_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the long-format CSV dumps and return the latest flux for each sensor pixel."""
    lines = read_table(spark, data_dir, "ccd_lines")
    return loading.load_ccd_dumps(spark, lines, new_work_folder(spark, "ccd-dumps"))


def ccd_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid exposures to CSV with one line per pixel, and return the written lines."""
    images = to_image_tiles(read_exposures(spark, data_dir))
    lines = text_dumps.write_ccd_lines(images, new_work_folder(spark, "ccd-dumps"))
    key_exprs = [
        f"int(fields[{i}]) AS {name}" for i, name in enumerate(["ccd", "x", "y"], 1)
    ]
    parsed_lines = lines.selectExpr("line", "split(line, ',') AS fields")
    return parsed_lines.selectExpr("bigint(fields[0]) AS visit", *key_exprs, "line")


def series_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wide-format CSV dumps and return one row per subject, voxel and volume."""
    lines = read_table(spark, data_dir, "series_lines")
    series = loading.load_series_dumps(
        spark, lines, new_work_folder(spark, "series-dumps")
    )
    return series.selectExpr(*SUBJECT_KEYS, "voxel", "posexplode(series) AS (vol, v)")


def series_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each subject's scan to CSV with one line per voxel, and return the written lines."""
    volumes = read_volumes(spark, data_dir).with_depth(SUBJECT_KEYS).load()
    return text_dumps.write_series_lines(
        volumes, new_work_folder(spark, "series-dumps")
    )


def flat_plane_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest headerless dump of each plane and return its values with coordinates."""
    dumps = read_table(spark, data_dir, "plane_dumps")
    planes = loading.load_planes(dumps, new_work_folder(spark, "planes"))
    return exposures_to_cells(planes, "plane", v="data")


def zip_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pixels of exposures that have dumps for all three planes: image, variance, mask."""
    dumps = read_table(spark, data_dir, "plane_dumps")
    exposures = loading.load_zipped_planes(dumps, new_work_folder(spark, "planes"))
    return exposures_to_cells(exposures).withColumn("good", is_good())
