"""A coadd's blur at any pixel, combined from the measured blurs of the sensors that supplied it.

Where sensors end or have gaps, the inputs of a coadd change from one pixel to the next, and its
blur with them. So each sensor's share of a patch tile is kept, as runs of pixels, beside its weight
and its blur. That table is a small fraction of the mosaics.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, struct, when

from lumatile.functions.pixels import is_positive
from lumatile.model import EXPOSURE, NOT_CLEAN_MASK, PATCH, WARP_KEYS, SkyMap
from lumatile.operators.aggregates import (
    compute_hot_key_splits,
    map_groups_with_summary,
)
from lumatile.operators.arrow import map_rows
from lumatile.operators.sky.exposures import PLANE_COLUMNS, planes_of
from lumatile.operators.sky.psf import KERNEL_RADIUS, coadd_psf
from lumatile.operators.staging import stage
from lumatile.operators.tiles import (
    SQUARE_SIDE,
    is_in_runs,
    encode_runs,
    get_plane_array,
)

GRID_KEYS = ["grid_x", "grid_y"]
TILE_KEYS = [*PATCH, "top", "left"]


def compute_sensor_contributions(
    mosaics: DataFrame, exposures: DataFrame, sky: SkyMap
) -> DataFrame:
    """Return the `runs` of clean pixels each sensor supplies to a mosaic tile, with `weight` and `blur`.

    `exposures` has one row per exposure, with its WCS and measured `psf_sigma`. `blur` is that PSF
    width in grid pixels, or null if it was not measured.
    """

    def encode_sensor_runs(tile):
        is_clean = ~np.isnan(planes_of(tile).usable(NOT_CLEAN_MASK).image)
        source_ccd = get_plane_array(tile, "winner")
        for ccd in np.unique(source_ccd[is_clean]).tolist():
            yield ccd, *tile.origin, tile.shape[1], encode_runs(
                is_clean & (source_ccd == ccd)
            )

    label_cols = [*WARP_KEYS, "weight"]
    weighted_mosaics = mosaics.where("weight IS NOT NULL")
    tiles = weighted_mosaics.select(
        *label_cols, "origin", "shape", "winner", *PLANE_COLUMNS
    )
    sensor_runs = map_rows(
        tiles,
        encode_sensor_runs,
        "ccd int, top int, left int, width int, runs array<int>",
        label_cols,
    )
    pixel_scale = expr("sqrt(abs(wcs.cd1_1 * wcs.cd2_2 - wcs.cd1_2 * wcs.cd2_1))")
    psf_width = when(
        is_positive("psf_sigma"),
        col("psf_sigma") * pixel_scale * 3600 / sky.pixel_arcsec,
    )
    return sensor_runs.join(
        stage(exposures.select(*EXPOSURE, psf_width.alias("blur"))).side(), EXPOSURE
    )


def evaluate_coadd_psf(
    contributions: DataFrame,
    positions: DataFrame,
    sky: SkyMap,
    side: int = SQUARE_SIDE,
    radius: int = KERNEL_RADIUS,
) -> DataFrame:
    """Evaluate the coadd PSF at grid positions, returning grid_x, grid_y, dx, dy, kernel_v and n_inputs.

    `contributions` is the output of `compute_sensor_contributions` for mosaics with tile size `side`.
    Positions with no contributing sensor of known PSF width produce no rows.
    """
    patch_exprs = [f"int(grid_{axis} div {sky.patch_size}) AS p{axis}" for axis in "xy"]
    local_exprs = [
        f"int(grid_{axis} % {sky.patch_size} + {sky.border}) AS {axis}" for axis in "xy"
    ]
    located = positions.selectExpr(*GRID_KEYS, *patch_exprs, *local_exprs).where(
        "least(grid_x, grid_y) >= 0"
    )
    located = located.selectExpr(
        "*", f"y - y % {side} AS top", f"x - x % {side} AS left"
    )
    tile_positions = located.groupBy(*TILE_KEYS).agg(
        collect_set(struct(*GRID_KEYS, "x", "y")).alias("asked")
    )
    tile_positions = tile_positions.select(
        *TILE_KEYS, *(f"asked.{name}" for name in (*GRID_KEYS, "x", "y"))
    )

    def match_sensors(tile, sensors):
        for sensor in sensors:
            is_covered = is_in_runs(
                sensor.runs, (tile.y - tile.top) * sensor.width + tile.x - tile.left
            )
            if is_covered.any():
                yield sensor.weight, sensor.blur, tile.grid_x[is_covered], tile.grid_y[
                    is_covered
                ]

    with_psf = contributions.where("blur IS NOT NULL")
    splits, _ = compute_hot_key_splits(with_psf.groupBy(*TILE_KEYS).count())
    output_schema = "weight double, seeing double, grid_x array<int>, grid_y array<int>"
    matched = map_groups_with_summary(
        with_psf,
        tile_positions,
        TILE_KEYS,
        match_sensors,
        output_schema,
        splits,
        EXPOSURE,
    )
    psf_inputs = matched.selectExpr(
        "weight", "seeing", "inline(arrays_zip(grid_x, grid_y))"
    )
    return coadd_psf(psf_inputs, radius, GRID_KEYS)


def measure_coadd_psf_size(
    contributions: DataFrame, positions: DataFrame, sky: SkyMap, side: int = SQUARE_SIDE
) -> DataFrame:
    """Add `n_inputs`, the PSF width `blur_sigma` and the effective area `blur_area` to each position."""
    psf_sizes = (
        evaluate_coadd_psf(contributions, positions, sky, side)
        .groupBy(*GRID_KEYS)
        .agg(
            F.max("n_inputs").alias("n_inputs"),
            expr("sqrt(sum(kernel_v * dx * dx)) AS blur_sigma"),
            expr("1 / sum(kernel_v * kernel_v) AS blur_area"),
        )
    )
    return positions.join(psf_sizes, GRID_KEYS, "left").fillna(0, ["n_inputs"])
