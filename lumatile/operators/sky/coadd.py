"""Stacking the visits of a patch into one deep image.

A warp is one visit's image of one patch, as cells (visit, px, py, x, y, v, variance, mask) or as
tiles. Either way a stack is summed before it is shuffled, so a deep patch is no hot spot.
"""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when
from pyspark.sql.types import ArrayType

from lumatile.functions.pixels import (
    has_flag,
    is_clean,
    is_finite,
    is_positive,
    set_flag,
)
from lumatile.model import (
    COADD_ZERO_POINT,
    MASK_PLANES,
    NO_DATA,
    NOT_CLEAN_MASK,
    PATCH,
    PATCH_PIXEL_KEYS,
    SAT,
    WARP_KEYS,
)
from lumatile.operators.arrow import (
    GEOMETRY_COLUMNS,
    pack_by_key,
    map_groups,
    map_partitions,
    output_schema,
)
from lumatile.operators.clipping import ClipRule
from lumatile.operators.sky.exposures import PLANE_SCHEMA, PLANE_COLUMNS, Planes
from lumatile.operators.staging import StagedTable, lookup, stage
from lumatile.operators.tiles import COMBINE_GROUPS, COMBINE_VALUES

# The interval is closed so that a constant variance plane survives.
VARIANCE_CLIP_RULE = ClipRule(k=3, passes=2, closed=True)
# A coadd pixel is flagged as saturated if such samples hold more than this share of its weight.
SATURATED_FRACTION = 0.1
STACK_SCHEMA = f"n_used array<bigint>, {PLANE_SCHEMA}"


def select_finite_samples(pixels: DataFrame) -> DataFrame:
    """The cells with a finite v, as a double, whatever their masks and variances."""
    finite = pixels.where(is_finite("v")).drop("variance", "mask")
    return finite.withColumn("v", col("v").cast("double"))


def compute_visit_weights(
    pixels: DataFrame, rule: ClipRule = VARIANCE_CLIP_RULE
) -> DataFrame:
    """Per warp with a clean pixel: its weight, one over the clipped mean of its variances."""
    return _compute_warp_weights(pixels, rule).where("weight IS NOT NULL")


def _compute_warp_weights(
    pixels: DataFrame, rule: ClipRule = VARIANCE_CLIP_RULE
) -> DataFrame:
    """A warp is no larger than its patch, so its variances are gathered and clipped in one go."""

    def weigh(bundles):
        variances = np.concatenate([part.variance for part in bundles])
        # Sorted, the sums do not depend on how the warp was split.
        clean = np.sort(variances[~np.isnan(variances)]).astype(float)
        used = rule.survivors(clean)
        yield clean.size, used.size, 1 / used.mean() if used.size else None

    if not is_packed_by_warp(pixels):
        pixels = pack_by_key(pixels.select(*WARP_KEYS, clean_variance()), WARP_KEYS)
    returns = "n_clean bigint, n_used bigint, weight double"
    return map_groups(pixels.select(*WARP_KEYS, "variance"), WARP_KEYS, weigh, returns)


def clean_variance() -> Column:
    """A cell's variance, null unless the cell is clean."""
    return when(is_clean(), col("variance")).alias("variance")


def is_packed_by_warp(pixels: DataFrame) -> bool:
    """Whether pixels come as bundles by warp, with arrays of their `clean_variance`."""
    return isinstance(pixels.schema["variance"].dataType, ArrayType)


def zero_point_scale(target: float = COADD_ZERO_POINT) -> Column:
    """The factor that brings flux from the column flux_mag0 to the target; null if unknown."""
    return when(is_positive("flux_mag0"), target / col("flux_mag0"))


def deduplicate_headers(headers: DataFrame) -> DataFrame:
    return headers.dropDuplicates(WARP_KEYS)


def validate_warps(
    pixels: DataFrame, headers: DataFrame, zero_point: float = COADD_ZERO_POINT
) -> StagedTable:
    """Every warp of either table with its header, `weight` and `scale`, or a `reason` why not."""
    scaled = deduplicate_headers(headers).withColumns(
        {"scale": zero_point_scale(zero_point), "has_header": lit(True)}
    )
    reason = """CASE WHEN n_clean IS NULL THEN 'no_pixels'
                     WHEN has_header IS NULL THEN 'no_header'
                     WHEN scale IS NULL THEN 'bad_zero_point'
                     WHEN weight IS NULL THEN 'no_clean_pixels' END AS reason"""
    judged = (
        _compute_warp_weights(pixels)
        .join(scaled, WARP_KEYS, "full")
        .selectExpr("*", reason)
    )
    return stage(
        judged.drop("has_header"), contributing=expr("count_if(reason IS NULL)")
    )


def contributing(judged: StagedTable) -> StagedTable:
    """Those of `judge_warps` that have both a weight and a scale."""
    table = judged.table.where("reason IS NULL").drop("reason")
    return replace(judged, table=table, rows=judged.metrics["contributing"])


def select_contributing_warps(
    pixels: DataFrame, headers: DataFrame, zero_point: float = COADD_ZERO_POINT
) -> StagedTable:
    """The warps that have both a `weight` and a `scale`, with their header's other columns."""
    return contributing(validate_warps(pixels, headers, zero_point))


def compute_weighted_coadd(pixels: DataFrame, warps: StagedTable) -> DataFrame:
    """The coadd pixels that have a clean sample: n_visits, v and variance."""
    samples = lookup(pixels.where(is_clean()), warps.side(), WARP_KEYS)
    stacked = stack_cells(samples, lit(True))
    return stacked.selectExpr(*PATCH_PIXEL_KEYS, "n_used AS n_visits", "v", "variance")


def compute_coadd_masks(pixels: DataFrame, warps: StagedTable) -> DataFrame:
    """Every pixel that occurs in any warp: n_used, n_saturated and the coadd's mask."""
    samples = lookup(pixels, warps.side(), WARP_KEYS, "left")
    return stack_cells(samples).select(
        *PATCH_PIXEL_KEYS, "n_used", "n_saturated", "mask"
    )


def stack_cells(samples: DataFrame, clean: Column | None = None) -> DataFrame:
    """Stack cells that carry their warp's weight and scale; a null weight does not contribute.

    v is the weighted mean of the scaled clean samples, and its variance follows from theirs.
    The mask is the union of their masks, with SAT where saturation matters and NO_DATA where
    nothing was used. Whatever a caller leaves unselected is not computed.
    """
    counted = col("weight").isNotNull()
    judged = samples.withColumns(
        {
            "used": counted & (is_clean() if clean is None else clean),
            "saturated": counted & has_flag("mask", SAT),
        }
    )
    aggregates = [
        "count_if(used) AS n_used",
        "count_if(saturated) AS n_saturated",
        "sum(if(used, weight, 0D)) AS used_weight",
        "sum(if(saturated, weight, 0D)) AS saturated_weight",
        "sum(if(used, weight * scale * v, 0D)) AS flux",
        "sum(if(used, (weight * scale) * (weight * scale) * variance, 0D)) AS spread",
        "bit_or(if(used, mask, 0)) AS flags",
    ]
    matters = (
        f"saturated_weight > {SATURATED_FRACTION}D * (used_weight + saturated_weight)"
    )
    return (
        judged.groupBy(*PATCH_PIXEL_KEYS)
        .agg(*map(expr, aggregates))
        .selectExpr(
            *PATCH_PIXEL_KEYS,
            "n_used",
            "n_saturated",
            "try_divide(flux, used_weight) AS v",
            "try_divide(spread, used_weight * used_weight) AS variance",
            f"flags | if({matters}, {SAT}, 0) | if(n_used = 0, {NO_DATA}, 0) AS mask",
        )
    )


def stack_tiles(tiles: DataFrame, keys: Sequence[str] = PATCH) -> DataFrame:
    """The rule of `weighted_stack` for tiles on one grid, giving tiles with a plane `n_used`."""
    place = [*keys, *GEOMETRY_COLUMNS]

    def partial_sums(rows):
        held, size = {}, 0
        for tile in rows:
            key, (sums, flags) = tile[: len(place)], compute_stack_terms(tile)
            if key in held:
                held[key] = held[key][0] + sums, held[key][1] | flags
                continue
            if size > COMBINE_VALUES or len(held) >= COMBINE_GROUPS:
                yield from ((*key, *totals) for key, totals in held.items())
                held, size = {}, 0
            held[key] = sums, flags
            size += sums.size
        yield from ((*key, *totals) for key, totals in held.items())

    def merge(parts):
        sums = flags = 0
        for part in parts:
            sums, flags = sums + part.sums, flags | part.flags
        yield finalize_stack(sums, flags)

    wanted = tiles.where("weight IS NOT NULL").select(
        *place, "weight", "scale", *PLANE_COLUMNS
    )
    schema = output_schema(wanted, place, "sums array<double>, flags array<int>")
    partial = map_partitions(wanted, partial_sums, schema)
    return map_groups(partial, place, merge, STACK_SCHEMA)


def compute_stack_terms(tile: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Inside a kernel: what a tile with a weight and a scale adds to a stack's sums and flags."""
    image, variance, mask = Planes(tile.image, tile.variance, tile.mask).usable(
        NOT_CLEAN_MASK
    )
    used = ~np.isnan(image)
    factor = tile.weight * tile.scale
    flux, spread = np.where(used, [factor * image, factor * factor * variance], 0)
    sums = [used, tile.weight * used, tile.weight * (mask & SAT != 0), flux, spread]
    return np.array(sums), mask * used


def finalize_stack(sums: np.ndarray, flags: np.ndarray) -> tuple[np.ndarray, ...]:
    """Inside a kernel: the planes of STACKED, from the totals of `stack_terms`."""
    n_used, weight, saturated, flux, spread = sums.reshape(5, -1)
    flags[saturated > SATURATED_FRACTION * (weight + saturated)] |= SAT
    flags[n_used == 0] |= NO_DATA
    weight[n_used == 0] = np.nan
    return n_used.astype(np.int64), flux / weight, spread / (weight * weight), flags


def count_mask_planes(pixels: DataFrame) -> DataFrame:
    """Per patch and mask plane: the flagged rows, their visits and their share of all rows.

    A null mask or a missing value counts as NO_DATA. Counting by warp first turns the distinct
    count of visits into a plain one.
    """
    missing = col("mask").isNull() | ~is_finite("v")
    flagged = pixels.withColumn(
        "mask", set_flag(coalesce("mask", lit(0)), NO_DATA, missing)
    )
    by_warp = flagged.groupBy(*WARP_KEYS).agg(
        count("*").alias("n_rows"),
        *(
            count_if(has_flag("mask", bit)).alias(name)
            for name, bit in MASK_PLANES.items()
        ),
    )
    by_plane = by_warp.unpivot([*PATCH, "n_rows"], list(MASK_PLANES), "plane", "n")
    return by_plane.groupBy(*PATCH, "plane").agg(
        expr("sum(n) AS n_flagged"),
        expr("count_if(n > 0) AS n_visits"),
        expr("sum(n) / sum(n_rows) AS flagged_share"),
    )
