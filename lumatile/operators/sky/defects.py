"""Detect dead sensor columns and report how often and since when they have been dead.

Each tile is reduced map-side to one count per column, so no pixel data is shuffled. The remaining
sums are partially aggregated before the shuffle, so a sensor can have any number of visits.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from lumatile.model import EXPOSURE, NOT_GOOD_MASK
from lumatile.operators.arrow import GEOMETRY_COLUMNS, map_rows
from lumatile.operators.sky.exposures import (
    PLANE_COLUMNS,
    planes_of,
    exposures_to_tiles,
)

# Width is part of the key because images of different widths use different readout modes.
SENSOR_COLUMN_KEYS = ["ccd", "width", "x"]


def compute_column_health(
    exposures: DataFrame, min_good_fraction: float = 0.5
) -> DataFrame:
    """Return health statistics per sensor column, from exposures or non-overlapping tiles.

    A column is *dead* in an exposure if less than `min_good_fraction` of its pixels are good. It is
    dead in `n_dead` of `n_exposures`, first in `first_dead_visit`. `still_dead` is true if it is
    dead in the latest visit, and `good_share` is the fraction of good pixels across all exposures.
    """

    def count_good_pixels(tile: tuple) -> Iterator[tuple]:
        is_good = ~np.isnan(planes_of(tile).usable(NOT_GOOD_MASK).image)
        yield tile.extent[1], tile.origin[1], tile.shape[0], is_good.sum(axis=0)

    tiles = exposures_to_tiles(exposures).select(
        *EXPOSURE, *GEOMETRY_COLUMNS, *PLANE_COLUMNS
    )
    tile_counts = map_rows(
        tiles,
        count_good_pixels,
        "width int, x0 int, n int, counts array<int>",
        EXPOSURE,
    )
    column_counts = tile_counts.selectExpr("*", "posexplode(counts) AS (i, n_good)")
    by_visit = column_counts.withColumn("x", expr("x0 + i")).groupBy(
        *SENSOR_COLUMN_KEYS, "visit"
    )
    visit_counts = by_visit.agg(F.sum("n").alias("n"), F.sum("n_good").alias("n_good"))
    aggregates = [
        "count(*) AS n_exposures",
        "count_if(dead) AS n_dead",
        "min(if(dead, visit, NULL)) AS first_dead_visit",
        "max_by(dead, visit) AS still_dead",
        "sum(n_good) / sum(n) AS good_share",
    ]
    is_dead = col("n_good") < min_good_fraction * col("n")
    return (
        visit_counts.withColumn("dead", is_dead)
        .groupBy(*SENSOR_COLUMN_KEYS)
        .agg(*map(expr, aggregates))
    )
