"""Streaming sky background subtraction for incoming FITS exposures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull
from pyspark.sql.streaming import DataStreamWriter

from lumatile.operators.sky.background import (
    BIN_SIZE,
    FIRST_TILE_PREDICATE,
    subtract_background,
)
from lumatile.sources.files import load_file_table
from lumatile.sources.fits import FITS_PIXELS, filter_exposure_files, read_fits_headers
from lumatile.sources.store import WRITE_OPTIONS, Table, with_outcome

REPORT_SCHEMA = """visit bigint, ccd int, status string, n_clean bigint, sky_level double,
            residual_rms double, reason string"""


def calibrate_files(
    files: DataFrame, output: str, bin_size: int = BIN_SIZE
) -> DataStreamWriter:
    """Subtract the sky from each exposure in a file stream and append it to the `exposures` table.

    Failures go to the `outcome=rejected` partition with their `reason`. The job is stateless, and
    the file sink's commit log guarantees exactly-once output.
    """
    headers = read_fits_headers(
        filter_exposure_files(load_file_table(files.sparkSession, files))
    )
    exposures = headers.withColumn("readable", isnull("reason")).drop("keywords")
    subtracted = subtract_background(exposures, bin_size, FITS_PIXELS)
    status_expr = "if(readable, coalesce(reason, 'ok'), 'unreadable') AS status"
    results = with_outcome(subtracted.selectExpr("*", status_expr).drop("readable"))
    sink_options = {
        "path": f"{output}/exposures",
        "checkpointLocation": f"{output}/progress",
    }
    writer = results.writeStream.format("parquet").partitionBy("outcome")
    return writer.options(**sink_options, **WRITE_OPTIONS)


def read_report(spark: SparkSession, output: str) -> DataFrame:
    """Return the status and sky statistics of every exposure processed so far."""
    tiles = Table(spark, f"{output}/exposures").load(
        f"{REPORT_SCHEMA}, core array<int>"
    )
    return tiles.where(FIRST_TILE_PREDICATE).drop("core")
