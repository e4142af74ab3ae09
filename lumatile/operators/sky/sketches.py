"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from lumatile.functions.indexing import components, ravel
from lumatile.functions.pixels import is_clean
from lumatile.model import PATCH, WARP_KEYS, SkyMap
from lumatile.operators.sky.patches import stitch_patches
from lumatile.operators.staging import lookup, stage


def observing_night(timestamp_col: str) -> Column:
    """Return the date of the evening on which a timestamp's observing night began."""
    return expr(f"date({timestamp_col} - INTERVAL 12 HOURS)")


def patch_quantiles(
    pixels: DataFrame, quantiles: Mapping[str, float], accuracy: int = 1000
) -> DataFrame:
    """Estimate named flux quantiles of each patch's clean pixels, with rank error up to 1 / accuracy."""
    estimates = percentile_approx(
        col("v").cast("double"), list(quantiles.values()), accuracy
    )
    by_patch = pixels.where(is_clean()).groupBy(*PATCH)
    summary = by_patch.agg(count("*").alias("n_samples"), estimates.alias("estimates"))
    return summary.select(
        *PATCH, "n_samples", *components("estimates", list(quantiles))
    )


def estimate_sky_coverage(
    pixels: DataFrame, headers: DataFrame, sky: SkyMap, lg_config_k: int = 14
) -> DataFrame:
    """Count clean samples per night and estimate the nightly and cumulative distinct grid pixels.

    HyperLogLog sketches with 2^lg_config_k registers have a standard error of
    1.04 / sqrt(2^lg_config_k). The running total merges one sketch per night, so the unpartitioned
    window is bounded by the number of nights.
    """
    warp_nights = headers.select(
        *WARP_KEYS, observing_night("observed_at").alias("night")
    ).where("night IS NOT NULL")
    dated_pixels = lookup(
        pixels.where(is_clean()), stage(warp_nights.distinct()).side(), WARP_KEYS
    )
    samples = stitch_patches(dated_pixels, sky)
    pixel_index = ravel(["grid_y", "grid_x"], [sky.size, sky.size])
    nightly_sketches = samples.groupBy("night").agg(
        count("*").alias("n_samples"),
        hll_sketch_agg(pixel_index, lg_config_k).alias("sketch"),
    )
    cumulative_window = Window.orderBy("night").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return nightly_sketches.select(
        "night",
        "n_samples",
        hll_sketch_estimate("sketch").alias("night_pixels"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "total_pixels"
        ),
    )
