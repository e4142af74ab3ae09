"""Examples of running user-defined functions from Python and from SQL."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from lumatile.model import EXPOSURE, SUBJECT_KEYS, VOLUME_KEYS, XYZ, YX
from lumatile.operators.aggregates import Aggregate, aggregate_images
from lumatile.operators.image_set import deduplicate_uploads
from lumatile.operators.sky.exposures import to_image_tiles
from lumatile.operators.sql_functions import register_functions
from lumatile.operators.stencils import map_tiles
from lumatile.operators.tiles import (
    CUBE_SIDE,
    cube_grid,
    cube_side_expr,
    to_cells,
    get_plane_array,
)
from lumatile.operators.user_functions import (
    Fold,
    flat_map_images,
    fold_images,
    map_images,
)
from lumatile.plans import sql_study, sql_survey
from lumatile.plans.sky import Settings
from lumatile.queries.inputs import (
    SKY_MAP,
    read_exposures,
    read_gradients,
    read_volumes,
)
from lumatile.session import new_work_folder
from lumatile.sources.tables import read_table
from lumatile.sources.warehouse import Warehouse

QUALITY_REPORT = """
    WITH measured AS (
        SELECT subject_id, vol, data, shape, noise_level(data, shape) AS sigma
        FROM {volumes}
    ),
    by_block AS (
        SELECT subject_id, vol, sigma, image_mean(block.data) AS block_mean
        FROM measured LATERAL VIEW explode(split_blocks(data, shape, 4)) AS block
    ),
    by_volume AS (
        SELECT subject_id, sigma, count(*) AS n_blocks, max(block_mean) AS max_block_mean
        FROM by_block
        GROUP BY subject_id, vol, sigma
    )
    SELECT subject_id, int(count(*)) AS n_vols, avg(sigma) AS mean_sigma,
           sum(n_blocks) AS n_blocks, max(max_block_mean) AS max_block_mean
    FROM by_volume
    GROUP BY subject_id
"""


def map_images_with_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sky median and contrast of each upload; failed rows get an error message."""
    uploads = deduplicate_uploads(read_table(spark, data_dir, "ccd_exposures"))
    images = uploads.select("upload_id", "width", "height", "image")
    return map_images(
        images, ["upload_id"], sky_contrast, "sky_median double, contrast double"
    )


def sky_contrast(upload: tuple) -> tuple[float, float]:
    """Return the median and the peak's distance above it, in median absolute deviations."""
    if upload.image is None or upload.image.size != upload.width * upload.height:
        raise ValueError("the image does not have the stated size")
    values = upload.image[np.isfinite(upload.image)].astype(float)
    if not values.size:
        raise ValueError("the image has no finite value")
    median = float(np.median(values))
    return median, (float(values.max()) - median) / float(
        np.median(np.abs(values - median))
    )


def flat_map_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bright axial slices of each valid volume, numbered within the volume."""
    schema = "z int, slice_mean double, slice_max double"
    return flat_map_images(
        read_volumes(spark, data_dir).load(), VOLUME_KEYS, bright_slices, schema
    )


def bright_slices(volume: tuple) -> Iterator[tuple]:
    """Yield (z, mean, max) for each slice whose maximum exceeds half the volume's maximum."""
    values = get_plane_array(volume).astype(float)
    means = values.mean(axis=(0, 1))
    maxima = values.max(axis=(0, 1))
    return ((z, means[z], maxima[z]) for z in np.flatnonzero(maxima > maxima.max() / 2))


def reduce_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each voxel's absolute differences between consecutive volumes and locate the largest."""
    volumes = (
        read_volumes(spark, data_dir)
        .with_depth(SUBJECT_KEYS)
        .label(side=cube_side_expr("depth"))
    )
    fold = Fold(Jumps.start, Jumps.update, lambda state: state[1:])
    schema = "total array<double>, greatest array<double>, vol array<int>"
    folded = fold_images(
        volumes.load(), SUBJECT_KEYS, "vol", fold, schema, cube_grid("side")
    )
    voxels = to_cells(
        folded, SUBJECT_KEYS, XYZ, total_jump="total", max_jump="greatest", vol="vol"
    )
    return voxels.selectExpr("*", "if(max_jump IS NULL, NULL, vol) AS jump_vol").drop(
        "vol"
    )


class Jumps(NamedTuple):
    """The fold state for one tile. `greatest` is NaN until two volumes have been compared."""

    previous: np.ndarray
    total: np.ndarray
    greatest: np.ndarray
    vol: np.ndarray

    @staticmethod
    def start(tile: tuple) -> "Jumps":
        size = tile.data.size
        return Jumps(
            tile.data, np.zeros(size), np.full(size, np.nan), np.zeros(size, int)
        )

    def update(self, tile: tuple) -> "Jumps":
        abs_diff = np.abs(tile.data.astype(float) - self.previous)
        vol = np.where(abs_diff <= self.greatest, self.vol, tile.vol)
        return Jumps(
            tile.data, self.total + abs_diff, np.fmax(self.greatest, abs_diff), vol
        )


def merge_volume_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-voxel mean and variance by subject, separately for b0 and weighted volumes."""
    b0_flags = read_gradients(spark, data_dir).select(*VOLUME_KEYS, "is_b0")
    volumes = read_volumes(spark, data_dir).attach(b0_flags, VOLUME_KEYS)
    keys = [*SUBJECT_KEYS, "is_b0"]
    maps = aggregate_images(
        volumes.staged().load(), keys, VOXEL_VARIANCE, cube_grid(CUBE_SIDE)
    )
    voxels = to_cells(
        maps, [*keys, "n_vols"], XYZ, mean_v="mean", variance_v="variance"
    )
    return voxels.select(*keys, *XYZ, "n_vols", "mean_v", "variance_v")


class Moments(NamedTuple):
    """Per-voxel mean and sum of squared deviations, with a numerically stable merge.

    Uses the parallel variance algorithm of Chan, Golub and LeVeque (1979).
    """

    n: int = 0
    mean: np.ndarray | float = 0.0
    squares: np.ndarray | float = 0.0

    def update(self, tile: tuple) -> "Moments":
        return self.merge(Moments(1, tile.data.astype(float)))

    def merge(self, other: "Moments") -> "Moments":
        if not (self.n and other.n):
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        squares = self.squares + other.squares + delta * delta * (self.n * other.n / n)
        return Moments(n, self.mean + delta * (other.n / n), squares)

    def finish(self) -> tuple:
        if self.n == 0:
            return 0, None, None
        variance = (
            self.squares / (self.n - 1)
            if self.n > 1
            else np.full_like(self.mean, np.nan)
        )
        return self.n, self.mean, variance


VOXEL_VARIANCE = Aggregate(
    start=Moments,
    update=Moments.update,
    merge=Moments.merge,
    finish=Moments.finish,
    returns="n_vols int, mean array<double>, variance array<double>",
)


def map_tiles_with_halo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the local value range around each pixel, using tiles with a one-pixel halo."""
    ranges = map_tiles(
        to_image_tiles(read_exposures(spark, data_dir)), local_range, side=16, halo=1
    )
    pixels = to_cells(ranges, EXPOSURE, YX, local_range="data")
    return pixels.select(*EXPOSURE, "x", "y", "local_range")


def local_range(window: np.ndarray) -> np.ndarray:
    """Return the range (max - min) of the finite values in each 3 x 3 neighbourhood."""
    finite = np.where(np.isfinite(window), window, np.nan)

    def reduce_3x3(op):
        rows = op(op(finite[:-2], finite[1:-1]), finite[2:])
        return op(op(rows[:, :-2], rows[:, 1:-1]), rows[:, 2:])

    return reduce_3x3(np.fmax) - reduce_3x3(np.fmin)


def sql_image_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-subject quality report in SQL, using the registered image functions."""
    register_functions(spark)
    return spark.sql(QUALITY_REPORT, volumes=read_volumes(spark, data_dir).load())


def sql_block_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean anisotropy and diffusivity by subject and block, using SQL over named tables."""
    warehouse = Warehouse(spark, new_work_folder(spark, "study"))
    tables = (
        read_table(spark, data_dir, name) for name in ("dwi_volumes", "gradient_files")
    )
    sql_study.store_study(warehouse, *tables)
    return sql_study.fit_blocks(warehouse)


def sql_survey_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survey depth and source statistics per patch, using SQL at every stage."""
    warehouse = Warehouse(spark, new_work_folder(spark, "survey"))
    uploads = read_table(spark, data_dir, "ccd_exposures")
    return sql_survey.run_survey(warehouse, uploads, Settings(SKY_MAP))
