"""Neighbourhood filters and per-image statistics."""

from pyspark.sql import DataFrame, SparkSession

from lumatile.model import EXPOSURE, SUBJECT_KEYS, VOLUME_KEYS, XYZ, YX
from lumatile.operators import stencils, threshold
from lumatile.operators.mri.masking import compute_smoothed_b0
from lumatile.operators.sky.exposures import to_image_tiles
from lumatile.operators.tiles import to_cells
from lumatile.queries.inputs import read_b0_volumes, read_exposures, read_volumes

CROSS_KERNEL = [[0, 1, 0], [1, 10, 1], [0, 1, 0]]


def convolve_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convolve each valid exposure with a 3 x 3 cross-shaped kernel."""
    convolved = stencils.convolve(
        to_image_tiles(read_exposures(spark, data_dir)), CROSS_KERNEL
    )
    return to_cells(convolved, EXPOSURE, YX, filtered="data").select(
        *EXPOSURE, "x", "y", "filtered"
    )


def box_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the 3 x 3 x 3 neighbourhood of each voxel."""
    sums = stencils.box_sum(read_volumes(spark, data_dir).load(), radius=1)
    return to_cells(sums, VOLUME_KEYS, XYZ, box_total="data")


def median_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply two passes of a 9 x 9 x 9 median filter to each subject's mean b0 image."""
    smoothed = compute_smoothed_b0(read_b0_volumes(spark, data_dir).load())
    return to_cells(smoothed, SUBJECT_KEYS, XYZ, smoothed="data")


def estimate_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the noise level of each valid volume."""
    return stencils.estimate_noise(read_volumes(spark, data_dir).load(), VOLUME_KEYS)


def otsu_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Otsu threshold separating background from foreground in each valid volume."""
    volumes = threshold.with_value_range(read_volumes(spark, data_dir).load())
    return threshold.otsu_threshold(volumes, VOLUME_KEYS)
