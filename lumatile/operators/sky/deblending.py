"""Deblend multi-peak sources by assigning each pixel to the nearest peak of its source.

Comparing every pixel with every peak is quadratic for large sources, so brute force is only used
for sources with few peaks. For crowded sources, candidates are pruned top-down through a tree of
square cells, dropping only peaks that cannot be the nearest for any pixel in the cell.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    shiftright,
    sort_array,
    struct,
)

from lumatile.model import SkyMap
from lumatile.operators.staging import StagedTable, checkpoint, skew_aware_join, stage

CELL_KEYS = ["source_id", "cell_x", "cell_y"]
PEAK_KEYS = ["peak_y", "peak_x"]
# A cell at level n has side length 2^n.
LEAF_LEVEL, LEVEL_STEP = 3, 2
GRID_KEYS = ["grid_x", "grid_y"]
# Maximum number of pixel-to-peak distances computed at once inside a UDF.
MAX_DISTANCES = 1 << 16


def deblend(
    footprints: DataFrame, sky: SkyMap, max_brute_force_peaks: int = 32
) -> DataFrame:
    """Return one child per peak from `detect_footprints`, with its assigned area and flux."""
    assigned = with_nearest_child(footprints, sky, ["v"], max_brute_force_peaks)
    return assigned.groupBy("child_id", "source_id", "n_children").agg(
        count("*").cast("int").alias("area"), F.sum("v").alias("flux")
    )


def with_nearest_child(
    footprints: DataFrame,
    sky: SkyMap,
    value_columns: list[str],
    max_brute_force_peaks: int = 32,
) -> DataFrame:
    """Return each pixel's child_id (its nearest peak), source_id, n_children and `value_columns`."""
    pixels = checkpoint(
        footprints.select("source_id", *GRID_KEYS, *value_columns, "is_peak")
    )
    source_stats = pixels.groupBy("source_id").agg(
        expr("int(count_if(is_peak)) AS n_children"),
        expr("count(*) AS load"),
        expr("greatest(max(grid_x) - min(grid_x), max(grid_y) - min(grid_y)) AS span"),
    )
    sources = stage(
        source_stats,
        crowded_span=expr(f"max(if(n_children > {max_brute_force_peaks}, span, NULL))"),
    )
    peaks = pixels.where("is_peak").selectExpr(
        "source_id", "grid_x AS peak_x", "grid_y AS peak_y"
    )
    peaks = peaks.join(sources.side(), "source_id")

    has_few_peaks = col("n_children") <= max_brute_force_peaks
    assigned = _join_nearest_peak(
        pixels, peaks.where(has_few_peaks), ["source_id"], value_columns
    )
    if (max_span := sources.metrics["crowded_span"]) is not None:
        crowded_ids = StagedTable(
            sources.table.where(~has_few_peaks).select("source_id", "load"),
            sources.rows,
            {},
        )
        crowded_pixels = skew_aware_join(pixels, crowded_ids, ["source_id"], GRID_KEYS)
        candidates = _find_leaf_candidates(
            crowded_pixels, peaks.where(~has_few_peaks), max_span
        )
        candidates = candidates.withColumn("load", lit(4**LEAF_LEVEL))
        leaf_pixels = _with_cell_keys(crowded_pixels, LEAF_LEVEL)
        assigned = assigned.union(
            _join_nearest_peak(leaf_pixels, candidates, CELL_KEYS, value_columns)
        )

    child_id = expr(f"bigint(peak_y) * {sky.size} + peak_x AS child_id")
    return assigned.select(child_id, "source_id", "n_children", *value_columns)


def find_nearest_peaks(pixels: np.ndarray, peaks: np.ndarray) -> np.ndarray:
    """Return the nearest peak's index for each (y, x) row; ties go to the first (runs in a UDF)."""
    low, high = pixels.min(axis=0), pixels.max(axis=0)
    min_dist_sq = (np.maximum(np.maximum(low - peaks, peaks - high), 0) ** 2).sum(
        axis=1
    )
    max_dist_sq = (np.maximum(high - peaks, peaks - low) ** 2).sum(axis=1)
    candidates = np.flatnonzero(min_dist_sq <= max_dist_sq.min())
    if len(candidates) == 1 or len(pixels) * len(candidates) <= MAX_DISTANCES:
        return candidates[
            ((pixels[:, None] - peaks[candidates]) ** 2).sum(axis=2).argmin(axis=1)
        ]
    axis = np.argmax(high - low)
    nearest = np.empty(len(pixels), np.intp)
    in_upper_half = pixels[:, axis] > (low[axis] + high[axis]) // 2
    for half in (in_upper_half, ~in_upper_half):
        nearest[half] = candidates[find_nearest_peaks(pixels[half], peaks[candidates])]
    return nearest


def _join_nearest_peak(
    pixels: DataFrame,
    candidates: DataFrame,
    join_keys: list[str],
    value_columns: list[str],
) -> DataFrame:
    """Join each pixel to its nearest peak. Peaks are sorted by (y, x), so the lowest id wins ties."""
    peaks = sort_array(collect_list(struct(*PEAK_KEYS))).alias("peaks")
    peak_lists = stage(
        candidates.groupBy(*join_keys, "n_children", "load").agg(peaks),
        most=expr("coalesce(max(size(peaks)), 0)"),
    )
    dx = "bigint(p.peak_x - grid_x)"
    dy = "bigint(p.peak_y - grid_y)"
    distances = f"transform(peaks, p -> {dx} * {dx} + {dy} * {dy}) AS distances"
    nearest = "element_at(peaks, int(array_position(distances, array_min(distances)))) AS nearest"
    joined = skew_aware_join(
        pixels, peak_lists, join_keys, GRID_KEYS, peak_lists.metrics["most"]
    )
    assigned = joined.selectExpr("*", distances).selectExpr("*", nearest)
    return assigned.select(
        "source_id", "n_children", *value_columns, "nearest.peak_y", "nearest.peak_x"
    )


def _find_leaf_candidates(
    pixels: DataFrame, peaks: DataFrame, max_span: int
) -> DataFrame:
    """For each non-empty leaf cell, return the peaks that may be nearest to one of its pixels."""
    levels = range(
        LEAF_LEVEL, max(max_span.bit_length(), LEAF_LEVEL) + LEVEL_STEP, LEVEL_STEP
    )
    candidates = None
    for level in reversed(levels):
        cells = _with_cell_keys(pixels, level).select(*CELL_KEYS).distinct()
        if candidates is None:
            # At the top level a source overlaps at most four cells.
            pairs = peaks.join(cells, "source_id")
        else:
            parent_keys = {
                f"parent_{axis}": shiftright(f"cell_{axis}", LEVEL_STEP)
                for axis in "xy"
            }
            parents = candidates.withColumnsRenamed(
                {"cell_x": "parent_x", "cell_y": "parent_y"}
            )
            pairs = parents.join(
                cells.withColumns(parent_keys), ["source_id", *parent_keys]
            )
        # Repartition by peak: upper levels have few cells, which would skew the next level's tasks.
        candidates = checkpoint(
            _prune_candidates(pairs, 1 << level).repartition(*PEAK_KEYS)
        )
    return candidates


def _prune_candidates(pairs: DataFrame, side: int) -> DataFrame:
    """Drop peaks whose minimum distance to a cell exceeds another peak's maximum distance to it."""
    half_width = (side - 1) / 2
    offsets = [
        f"abs(peak_{axis} - cell_{axis} * {side}D - {half_width}D)" for axis in "xy"
    ]
    distances = pairs.selectExpr(
        "*",
        " + ".join(
            f"pow(greatest({offset} - {half_width}D, 0D), 2)" for offset in offsets
        )
        + " AS at_least",
        " + ".join(f"pow({offset} + {half_width}D, 2)" for offset in offsets)
        + " AS at_most",
    )
    bounds = distances.groupBy(*CELL_KEYS).agg(F.min("at_most").alias("bound"))
    return (
        distances.join(bounds, CELL_KEYS)
        .where("at_least <= bound")
        .select(*CELL_KEYS, *PEAK_KEYS, "n_children")
    )


def _with_cell_keys(pixels: DataFrame, level: int) -> DataFrame:
    return pixels.selectExpr(
        "*", f"grid_x >> {level} AS cell_x", f"grid_y >> {level} AS cell_y"
    )
