"""SQL interface to the sky survey, where each stage is a statement that produces a named table.

| Table               | One row per                                  | Bucketed by   |
| ------------------- | -------------------------------------------- | ------------- |
| `survey_calibrated` | exposure tile, or rejected exposure          |               |
| `survey_mosaics`    | tile of one visit's mosaic of a patch        | visit, px, py |
| `survey_weights`    | mosaic with at least one clean pixel         | visit, px, py |
| `survey_coadds`     | patch tile                                   |               |
| `survey_sources`    | source detected in the coadd                 |               |
| `survey_depths`     | patch                                        |               |

Pixels are shuffled once into the mosaic buckets, where weights are computed and joined locally, and
once more for stacking. A patch's visits are stacked by tree aggregation, so no task holds more than
a few tiles regardless of the number of visits.

In a later session, analysts can call `store_weights` with custom weights (for example, to exclude
cloudy visits) and then `stack_survey`, without rerunning calibration or warping.
"""

from collections.abc import Callable, Iterator
from functools import partial
from operator import attrgetter

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from lumatile.functions.pixels import is_positive
from lumatile.model import PATCH, WARP_KEYS
from lumatile.operators.aggregates import Aggregate
from lumatile.operators.cells import number_rows
from lumatile.operators.sky import coadd, mosaics
from lumatile.operators.sky.background import BackgroundSubtractor
from lumatile.operators.sky.calibration import make_source_analyzer
from lumatile.operators.sky.exposures import (
    PLANE_SCHEMA,
    PixelSource,
    get_latest_exposures,
    planes_of,
)
from lumatile.operators.sky.warping import warp_tile
from lumatile.operators.sql_functions import register_aggregate, register_table_operator
from lumatile.operators.staging import checkpoint
from lumatile.operators.tiles import BOX_SCHEMA
from lumatile.plans.sky import TILE_OVERLAP, Settings, detect_coadd_sources
from lumatile.sources.tables import WCS_TYPE
from lumatile.sources.warehouse import Warehouse

SENSOR_SCHEMA = "visit bigint, ccd int, flux_mag0 double"
TILE_SCHEMA = f"extent array<int>, {BOX_SCHEMA}, {PLANE_SCHEMA}"
# Maximum number of tiles, or partial stacks (twice the size of a tile), per aggregate call.
FAN_IN = 16

CALIBRATED_SQL = """
    SELECT * EXCEPT (background)
    FROM calibrate_exposures(TABLE(
        SELECT visit, ccd, flux_mag0, wcs, reason, width, height, image, variance, mask
        FROM {exposures}))
"""

# Repartition to match the table's bucketing, so grouping and writing need no further shuffle.
MOSAICS_SQL = """
    WITH pieces AS (
        SELECT /*+ REPARTITION({buckets}, visit, px, py) */ *
        FROM warp_tiles(TABLE(
            SELECT visit, ccd, flux_mag0, wcs, extent, origin, shape, core, image, variance, mask
            FROM survey_calibrated WHERE reason IS NULL))
    )
    SELECT visit, px, py, tile.*
    FROM (SELECT visit, px, py,
                 overlay_sensors(ccd, flux_mag0, extent, origin, shape, image, variance, mask) tile
          FROM pieces GROUP BY visit, px, py, tile_row, tile_col)
"""

WEIGHTS_SQL = """
    SELECT visit, px, py, weigh_mosaic(ccd, flux_mag0, shape, image, variance, mask).weight weight
    FROM survey_mosaics GROUP BY visit, px, py
"""

PARTIAL_AGG_SQL = """
    SELECT /*+ MERGE(survey_weights) */ px, py, extent, origin, shape, turn div :fan_in AS branch,
           stack_visits_state(weight, :zero_point / flux_mag0, image, variance, mask) AS state
    FROM survey_mosaics JOIN survey_weights USING (visit, px, py)
    GROUP BY px, py, extent, origin, shape, branch
"""

MERGE_AGG_SQL = """
    SELECT px, py, extent, origin, shape, parent AS branch, stack_visits_merge(state) AS state
    FROM (SELECT *, branch div :fan_in AS parent FROM ({below}))
    GROUP BY px, py, extent, origin, shape, parent
"""

COADDS_SQL = """
    SELECT px, py, extent, origin, shape, planes.*
    FROM (SELECT *, stack_visits_finish(state) AS planes FROM ({below}))
"""

DEPTHS_SQL = """
    WITH covered AS (
        SELECT px, py, count(*) AS n_pixels, max(pixel.n_used) AS max_visits,
               sqrt(avg(pixel.variance)) AS noise
        FROM survey_coadds LATERAL VIEW posexplode(arrays_zip(n_used, variance)) AS i, pixel
        WHERE pixel.n_used > 0 AND origin[0] + i div shape[1] BETWEEN :first AND :last
                               AND origin[1] + i % shape[1] BETWEEN :first AND :last
        GROUP BY px, py
    ),
    found AS (SELECT px, py, count(*) AS n, sum(flux) AS flux FROM survey_sources GROUP BY px, py)
    SELECT px, py, n_pixels, max_visits,
           -2.5D * log10(:threshold * noise / :zero_point) AS limiting_mag,
           coalesce(n, 0) AS n_sources, coalesce(flux, 0) AS source_flux
    FROM covered LEFT JOIN found USING (px, py)
"""


def register_survey_functions(
    spark: SparkSession, settings: Settings = Settings()
) -> None:
    """Register the survey steps as SQL functions. PSF matching (`psf_target`) is not supported.

    * `calibrate_exposures(TABLE(...))` returns the same tiles as `calibration.calibrate`.
    * `warp_tiles(TABLE(...))` resamples those tiles into one piece per patch tile they overlap.
    * `overlay_sensors` is an aggregate that overlays one visit's pieces of a tile. The result has
      the `ccd` and zero point of the lowest-numbered sensor.
    * `weigh_mosaic` is an aggregate that returns the `weight` of the tiles of one visit and patch.
    * `stack_visits(weight, scale, image, variance, mask)` aggregates tiles into the coadd planes.
    """
    if settings.psf_target is not None:
        raise ValueError(
            "the survey's SQL functions do not blur; match the exposures beforehand"
        )
    source_analyzer = make_source_analyzer(settings.detector, settings.deblend)
    subtractor = BackgroundSubtractor(
        settings.background_bin,
        PixelSource(),
        TILE_OVERLAP,
        settings.tile_side,
        False,
        source_analyzer,
    )
    sensor_wcs_schema = f"{SENSOR_SCHEMA}, wcs {WCS_TYPE}"
    register_table_operator(
        spark,
        "calibrate_exposures",
        subtractor.tiles,
        subtractor.returns(),
        sensor_wcs_schema,
    )
    piece_schema = f"px int, py int, extent array<int>, tile_row int, tile_col int, {BOX_SCHEMA}, {PLANE_SCHEMA}"
    register_table_operator(
        spark,
        "warp_tiles",
        partial(_warp_and_split_tile, settings=settings),
        piece_schema,
        SENSOR_SCHEMA,
    )

    mosaic_schema = f"ccd int, flux_mag0 double, {TILE_SCHEMA}"
    overlay = _make_sensor_ordered_aggregate(
        partial(_overlay_warp_pieces, side=settings.tile_side), mosaic_schema
    )
    register_aggregate(spark, "overlay_sensors", overlay, mosaic_schema)
    input_schema = f"ccd int, flux_mag0 double, shape array<int>, {PLANE_SCHEMA}"
    register_aggregate(
        spark,
        "weigh_mosaic",
        _make_sensor_ordered_aggregate(_compute_mosaic_weight, "weight double"),
        input_schema,
    )
    register_aggregate(
        spark,
        "stack_visits",
        STACK_AGGREGATE,
        f"weight double, scale double, {PLANE_SCHEMA}",
    )


def run_survey(
    warehouse: Warehouse,
    uploads: DataFrame,
    settings: Settings = Settings(),
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Build all survey tables from uploaded exposures and return `survey_depths`."""
    spark = warehouse.spark
    register_survey_functions(spark, settings)
    calibrated = spark.sql(CALIBRATED_SQL, exposures=get_latest_exposures(uploads))
    warehouse.store(calibrated, "survey_calibrated")
    warehouse.store(
        spark.sql(MOSAICS_SQL.format(buckets=warehouse.buckets)),
        "survey_mosaics",
        WARP_KEYS,
    )
    store_weights(warehouse, spark.sql(WEIGHTS_SQL))
    return _run_stacking(warehouse, settings, fan_in)


def store_weights(warehouse: Warehouse, weights: DataFrame) -> DataFrame:
    """Write one weight per visit and patch to `survey_weights`, keeping only positive weights.

    Adds `turn`, the visit's row number within its patch, which sets its position in the
    aggregation tree.
    """
    positive_weights = checkpoint(weights.select(*WARP_KEYS, "weight")).where(
        is_positive("weight")
    )
    numbered = number_rows(positive_weights, PATCH, ["visit"], "turn")
    return warehouse.store(numbered.table, "survey_weights", WARP_KEYS)


def stack_survey(
    warehouse: Warehouse, settings: Settings = Settings(), fan_in: int = FAN_IN
) -> DataFrame:
    """Write coadds, sources and depths from the stored mosaics and weights, and return the depths.

    Each patch's depth row has the number of inner pixels with data and their maximum visit count.
    `limiting_mag` is the magnitude at which a single pixel reaches the detection threshold.
    """
    warehouse.attach()
    register_survey_functions(warehouse.spark, settings)
    return _run_stacking(warehouse, settings, fan_in)


def build_coadd_sql(max_visit_index: int, fan_in: int = FAN_IN) -> str:
    """Build the query that stacks all patches, with enough merge levels for the deepest patch."""
    if fan_in < 2:
        raise ValueError("a tree needs a fan-in of at least 2")
    query = PARTIAL_AGG_SQL
    while max_visit_index := max_visit_index // fan_in:
        query = MERGE_AGG_SQL.format(below=query)
    return COADDS_SQL.format(below=query)


def _run_stacking(warehouse: Warehouse, settings: Settings, fan_in: int) -> DataFrame:
    spark, sky = warehouse.spark, settings.sky
    params = {
        "fan_in": fan_in,
        "zero_point": settings.zero_point,
        "threshold": settings.detector.threshold,
        "first": sky.border,
        "last": sky.border + sky.patch_size - 1,
    }
    (max_visit_index,) = spark.sql(
        "SELECT coalesce(max(turn), 0) FROM survey_weights"
    ).first()
    coadds = warehouse.store(
        spark.sql(build_coadd_sql(max_visit_index, fan_in), params), "survey_coadds"
    )
    warehouse.store(detect_coadd_sources(coadds, settings), "survey_sources")
    return warehouse.store(spark.sql(DEPTHS_SQL, params), "survey_depths")


def _warp_and_split_tile(tile: tuple, settings: Settings) -> Iterator[tuple]:
    for warp in warp_tile(tile, settings.sky, settings.kernel):
        for piece in mosaics.cut_warp(warp, settings.tile_side):
            yield warp.px, warp.py, warp.extent, *piece


def _make_sensor_ordered_aggregate(
    finalize: Callable[[list], tuple], output_schema: str
) -> Aggregate:
    """Build an aggregate that buffers a group's rows and passes them to `finalize` sorted by `ccd`.

    Only suitable for groups whose size is bounded by the camera and the patch size.
    """
    return Aggregate(
        start=list,
        update=lambda rows, row: [*rows, row],
        merge=list.__iadd__,
        finish=lambda rows: finalize(sorted(rows, key=attrgetter("ccd"))),
        returns=output_schema,
    )


def _overlay_warp_pieces(pieces: list, side: int) -> tuple:
    (tile,) = mosaics.overlay_sensors(iter(pieces), side)
    return (
        pieces[0].ccd,
        tile.flux_mag0,
        tile.extent,
        tile.origin,
        tile.shape,
        *planes_of(tile),
    )


def _compute_mosaic_weight(tiles: list) -> tuple:
    scaled = [
        planes_of(tile).scaled(tiles[0].flux_mag0 / tile.flux_mag0) for tile in tiles
    ]
    return (mosaics.compute_stacking_weight(scaled),)


def _merge_totals(totals: tuple, more: tuple) -> tuple:
    return totals[0] + more[0], totals[1] | more[1]


STACK_AGGREGATE = Aggregate(
    start=lambda: (0, 0),
    update=lambda totals, tile: _merge_totals(totals, coadd.compute_stack_terms(tile)),
    merge=_merge_totals,
    finish=lambda totals: (
        coadd.finalize_stack(*totals) if np.ndim(totals[0]) else (None,) * 4
    ),
    returns=coadd.STACK_SCHEMA,
)
