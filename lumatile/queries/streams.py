"""Queries that replay stored tables through streaming jobs in micro-batches and read the output."""

from pyspark.sql import DataFrame, SparkSession

from lumatile.queries.diffusion import to_mean_voxels
from lumatile.queries.inputs import SKY_MAP, read_gradients
from lumatile.session import new_work_folder
from lumatile.sources.tables import SCHEMAS, read_table, table_path
from lumatile.streaming import calibration, intake, mean_b0, running_coadd
from lumatile.streaming.feeds import run_until_caught_up, replay_table, small_state


def stream_nightly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uploads, exposures and late uploads by night and pointing."""
    output_dir = new_work_folder(spark, "intake")
    uploads = _replay_table(spark, data_dir, "ccd_exposures", intake.INPUT_SCHEMA)
    with small_state(spark):
        run_until_caught_up(intake.track_intake(uploads, output_dir))
    return intake.read_intake(spark, output_dir)


def stream_running_coadd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the inverse-variance coadd of all warped pixels."""
    output_dir = new_work_folder(spark, "running-coadd")
    pixels = _replay_table(spark, data_dir, "warp_pixels")
    headers = read_table(spark, data_dir, "warp_headers")
    run_until_caught_up(
        running_coadd.maintain_coadd(pixels, headers, output_dir, SKY_MAP)
    )
    return running_coadd.read_coadd(spark, output_dir)


def stream_mean_b0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's mean b0 image after processing all uploads and re-uploads."""
    output_dir = new_work_folder(spark, "running-mean-b0")
    uploads = _replay_table(spark, data_dir, "dwi_volumes")
    run_until_caught_up(
        mean_b0.maintain_mean_b0(uploads, read_gradients(spark, data_dir), output_dir)
    )
    return to_mean_voxels(mean_b0.read_means(spark, output_dir))


def stream_fits_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each FITS exposure and report its status, sky level and residual noise."""
    output_dir = new_work_folder(spark, "running-calibration")
    files = _replay_table(spark, data_dir, "fits_files")
    run_until_caught_up(calibration.calibrate_files(files, output_dir))
    return calibration.read_report(spark, output_dir).drop("reason")


def _replay_table(
    spark: SparkSession, data_dir: str, table_name: str, schema: str = ""
) -> DataFrame:
    path = table_path(data_dir, table_name)
    scratch_dir = new_work_folder(spark, "feed")
    return replay_table(spark, path, schema or SCHEMAS[table_name], scratch_dir)
