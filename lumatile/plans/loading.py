"""Ingestion jobs that decode files and text dumps into tables and quarantine unreadable input.

A `source` is a directory, or a DataFrame of files or lines. Rejected rows are written alongside
the accepted rows, in the `outcome=rejected` partition, each with its `reason`.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, when

from lumatile.functions.paths import (
    SCAN_FILENAME,
    extract_ccd,
    extract_subject_filename,
    extract_subject_id,
    extract_visit,
)
from lumatile.model import EXPOSURE
from lumatile.operators.mri.gradients import explode_gradients, parse_gradient_files
from lumatile.operators.staging import checkpoint
from lumatile.sources import fits, nifti, planes, text_dumps
from lumatile.sources.files import load_file_table
from lumatile.sources.store import Table, bucketed_by, save

Source = str | DataFrame


def build_file_inventory(
    spark: SparkSession, scans: Source, exposures: Source
) -> DataFrame:
    """List all files in the dMRI and sky archives, with the kind and IDs parsed from each path."""
    file_name = extract_subject_filename("file_path")
    dmri_files = load_file_table(spark, scans).withColumns(
        {
            "archive": lit("dmri"),
            "kind": when(file_name == SCAN_FILENAME, "scan").when(
                file_name.isin("bvals", "bvecs"), file_name
            ),
            "subject_id": extract_subject_id("file_path"),
        }
    )
    sky_files = load_file_table(spark, exposures).withColumns(
        {
            "archive": lit("sky"),
            "kind": when(extract_visit("file_path").isNotNull(), "exposure"),
            "visit": extract_visit("file_path"),
            "ccd": extract_ccd("file_path"),
        }
    )
    return dmri_files.unionByName(sky_files, allowMissingColumns=True).selectExpr(
        "archive",
        "file_path",
        "nvl(kind, 'other') AS kind",
        "subject_id",
        *EXPOSURE,
        "n_bytes",
    )


def load_gradients(files: DataFrame, output: str) -> DataFrame:
    """Return the gradients of valid subjects and write the other subjects to `invalid_subjects`."""
    parsed_gradients = checkpoint(parse_gradient_files(files))
    invalid_subjects = parsed_gradients.where("reason IS NOT NULL").select(
        "subject_id", "reason"
    )
    save(invalid_subjects, f"{output}/invalid_subjects")
    return explode_gradients(parsed_gradients)


def ingest_fits(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Decode exposure files into the `exposures` table, bucketed by visit."""
    decoded = fits.read_fits(fits.filter_exposure_files(load_file_table(spark, source)))
    table = Table(spark, f"{output}/exposures", bucketed_by("visit").in_place())
    return table.save_with_rejects(decoded)[0]


def catalog_fits(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Write exposure file headers to `fits_catalog` without reading pixel data."""
    headers = fits.read_fits_headers(
        fits.filter_exposure_files(load_file_table(spark, source))
    )
    return save(headers.drop("file_bytes", "root"), f"{output}/fits_catalog")


def ingest_nifti(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Decode NIfTI files into the `volumes` table, one row per volume with its affine."""
    decoded = nifti.read_nifti(nifti.filter_nifti_files(load_file_table(spark, source)))
    return Table(spark, f"{output}/volumes").save_with_rejects(decoded)[0]


def catalog_nifti(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Write NIfTI file headers to `nifti_catalog`."""
    headers = nifti.read_nifti_headers(
        nifti.filter_nifti_files(load_file_table(spark, source))
    )
    return save(headers, f"{output}/nifti_catalog")


def load_stack_dumps(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Load (x, y, t, v) samples from stitched image dumps, keeping the latest line per (x, y, t)."""
    lines = text_dumps.read_lines(
        spark, source, "file_id", _drop_valid_line_text(text_dumps.parse_stack_lines)
    )
    return lines.latest(
        _quarantine_rejected_lines(lines, output), ["x", "y", "t"]
    ).where("v IS NOT NULL")


def load_ccd_dumps(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Load CCD pixel dumps into the `pixels` table, bucketed by visit."""
    lines = text_dumps.read_lines(
        spark, source, "file_id", _drop_valid_line_text(text_dumps.parse_ccd_lines)
    )
    latest_pixels = lines.latest(
        _quarantine_rejected_lines(lines, output), [*EXPOSURE, "x", "y"]
    )
    return save(latest_pixels, f"{output}/pixels", bucketed_by(*EXPOSURE, "y", "x"))


def load_series_dumps(
    spark: SparkSession,
    source: Source,
    output: str,
    length: int = text_dumps.SCAN_LENGTH,
) -> DataFrame:
    """Load wide-format dumps into the `series` table, bucketed by subject, with one row per voxel.

    In a source directory, a subject's dump is either a `<subject>.csv` file or a
    `subject_id=<subject>` subdirectory.
    """
    source = source.distinct() if isinstance(source, DataFrame) else source
    parser = _drop_valid_line_text(
        partial(text_dumps.parse_series_lines, length=length)
    )
    lines = text_dumps.read_lines(
        spark, source, "subject_id", parser, text_dumps.SUBJECT_ID_PATTERN
    )
    series = _quarantine_rejected_lines(lines, output).withColumnRenamed(
        "line_no", "voxel"
    )
    return save(series, f"{output}/series", bucketed_by("subject_id", "voxel"))


def _drop_valid_line_text(
    parser: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame], DataFrame]:
    """Wrap a parser so that the raw text is kept only for rejected lines."""
    return lambda lines: parser(lines).withColumn(
        "line", expr("if(reason IS NULL, NULL, line)")
    )


def _quarantine_rejected_lines(lines: text_dumps.ParsedLines, output: str) -> DataFrame:
    """Write rejected lines to `rejected_lines` and return the valid ones."""
    rejected = lines.table.where("reason IS NOT NULL")
    rejected = rejected.select(lines.key, "line_no", "line", "reason")
    save(rejected.distinct(), f"{output}/rejected_lines")
    return lines.table.where("reason IS NULL").drop("line", "reason")


def load_planes(dumps: DataFrame, output: str) -> DataFrame:
    """Decode the latest dump of each plane into the `planes` table."""
    decoded = planes.decode_planes(dumps)
    return Table(dumps.sparkSession, f"{output}/planes").save_with_rejects(decoded)[0]


def load_zipped_planes(dumps: DataFrame, output: str) -> DataFrame:
    """Join image, variance and mask dumps into the `exposures` table."""
    exposure_tiles = planes.assemble_exposure_tiles(planes.decode_planes(dumps))
    return Table(dumps.sparkSession, f"{output}/exposures").save_with_rejects(
        exposure_tiles
    )[0]
