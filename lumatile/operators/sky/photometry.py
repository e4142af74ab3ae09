"""Forced photometry of coadd sources in each individual visit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from lumatile.functions.pixels import is_clean
from lumatile.model import PATCH, WARP_KEYS, SkyMap
from lumatile.operators.sky.patches import stitch_patches
from lumatile.operators.staging import (
    StagedTable,
    broadcast_if_small,
    lookup,
    skew_aware_join,
    stage,
)

GRID_KEYS = ["grid_x", "grid_y"]


def compute_light_curves(
    footprints: DataFrame, pixels: DataFrame, warps: StagedTable, sky: SkyMap
) -> DataFrame:
    """Return one row per source and visit with a clean pixel in the footprint, however faint.

    Each row has `n_pixels`, `flux` and `flux_err` on the coadd's zero point, and the earliest
    `observed_at` of the warps used. `coadd_flux` is the coadd's flux over the same pixels, so that
    missing pixels in a visit are not mistaken for dimming.
    """
    warp_counts = broadcast_if_small(
        warps.table.groupBy(*PATCH).agg(count("*").alias("load")), warps.rows
    )
    patch_exprs = [f"int(grid_{axis} div {sky.patch_size}) AS p{axis}" for axis in "xy"]
    apertures = footprints.selectExpr(
        *GRID_KEYS, *patch_exprs, "source_id", "v AS coadd_v"
    )
    apertures = stage(apertures.join(warp_counts, PATCH).drop(*PATCH))

    # Few pixels fall on a source, so filter and aggregate them before joining the warp headers.
    clean_pixels = stitch_patches(pixels.where(is_clean()).drop("mask"), sky)
    source_pixels = skew_aware_join(
        clean_pixels, apertures, GRID_KEYS, ["visit"], join=lookup
    )
    warp_totals = (
        source_pixels.selectExpr("*", *patch_exprs)
        .groupBy("source_id", *WARP_KEYS)
        .agg(
            count("*").alias("n"),
            *(F.sum(name).alias(name) for name in ("v", "variance", "coadd_v")),
        )
    )
    return (
        warp_totals.join(warps.side(), WARP_KEYS)
        .groupBy("source_id", "visit")
        .agg(
            expr("min(observed_at) AS observed_at"),
            expr("int(sum(n)) AS n_pixels"),
            expr("sum(scale * v) AS flux"),
            expr("sqrt(sum(scale * scale * variance)) AS flux_err"),
            expr("sum(coadd_v) AS coadd_flux"),
        )
    )
