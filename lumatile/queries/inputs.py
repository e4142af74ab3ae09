"""Input readers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from lumatile.model import SMALL_PATCHES
from lumatile.operators.image_set import ImageSet
from lumatile.operators.mri.gradients import b0_volumes, build_gradient_table
from lumatile.operators.mri.volumes import load_valid_volumes
from lumatile.operators.sky.exposures import get_valid_exposures
from lumatile.sources.tables import read_table

# The sky map that defines the patch layout of the raw tables.
SKY_MAP = SMALL_PATCHES


def read_volumes(spark: SparkSession, data_dir: str) -> ImageSet:
    return load_valid_volumes(read_table(spark, data_dir, "dwi_volumes"))


def read_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_gradient_table(read_table(spark, data_dir, "gradient_files"))


def read_b0_volumes(spark: SparkSession, data_dir: str) -> ImageSet:
    return b0_volumes(read_volumes(spark, data_dir), read_gradients(spark, data_dir))


def read_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_exposures(read_table(spark, data_dir, "ccd_exposures"))


def read_warps(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the pixel and header tables of the archived warps."""
    return read_table(spark, data_dir, "warp_pixels"), read_table(
        spark, data_dir, "warp_headers"
    )
