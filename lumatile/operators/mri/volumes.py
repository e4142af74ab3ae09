"""Deduplication and validation of uploaded volumes.

The latest upload of each (subject_id, vol) supersedes all others, even if it is invalid. Its
status is `kept` if it has a valid size, contains only finite values and matches the shape of the
subject's first defect-free volume.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, least, lit, ln, size, when, xxhash64

from lumatile.functions.indexing import matches_shape
from lumatile.functions.pixels import all_finite
from lumatile.model import SUBJECT_KEYS, VOLUME_KEYS, XYZ
from lumatile.operators.arrow import GEOMETRY_COLUMNS, map_rows
from lumatile.operators.image_set import (
    COPY_ID_COLUMN,
    DIGEST_COLUMN,
    ImageSet,
    build_image_set,
    latest,
    with_copy_id,
)
from lumatile.operators.staging import stage
from lumatile.operators.tiles import as_tiles, to_cells, get_plane_array

SIZE_COLUMNS = ["nx", "ny", "nz"]


def with_defect(uploads: DataFrame) -> DataFrame:
    """Add a `defect` column, if missing, with each upload's row-level validation error or null."""
    if "defect" in uploads.columns:
        return uploads
    has_valid_size = (
        (col("vol") >= 0)
        & (least(*SIZE_COLUMNS) >= 2)
        & matches_shape(size("voxels"), SIZE_COLUMNS)
    )
    defect = when(~has_valid_size, "bad_size").when(~all_finite("voxels"), "not_finite")
    return uploads.withColumn("defect", defect)


def judge_volumes(facts: DataFrame) -> DataFrame:
    """Return each volume's latest upload and its `status`, given metadata rows with a `defect`."""
    latest_uploads = latest(facts, VOLUME_KEYS, ["upload_id"])
    reference_shape_expr = (
        "min_by(struct(nx, ny, nz), if(defect IS NULL, vol, NULL)) AS scan_shape"
    )
    shapes = latest_uploads.groupBy(*SUBJECT_KEYS).agg(expr(reference_shape_expr))
    status_expr = "coalesce(defect, if(struct(nx, ny, nz) = scan_shape, 'kept', 'odd_shape')) AS status"
    return (
        latest_uploads.join(shapes, SUBJECT_KEYS)
        .selectExpr("*", status_expr)
        .drop("defect", "scan_shape")
    )


def load_valid_volumes(uploads: DataFrame) -> ImageSet:
    """Load the volumes with status `kept` from a table of uploads, as whole-volume tiles."""
    uploads = with_copy_id(uploads)
    join_keys = [*VOLUME_KEYS, COPY_ID_COLUMN]
    digest = xxhash64(*SIZE_COLUMNS, "voxels").alias(DIGEST_COLUMN)
    metadata = with_defect(uploads).select(
        *join_keys, "upload_id", *SIZE_COLUMNS, "defect", digest
    )
    valid_volumes = (
        judge_volumes(metadata)
        .where("status = 'kept'")
        .select(*join_keys, DIGEST_COLUMN)
    )
    pixels = as_tiles(uploads, SIZE_COLUMNS).select(
        *join_keys, *GEOMETRY_COLUMNS, col("voxels").alias("data")
    )
    return build_image_set(valid_volumes, pixels, join_keys)


def floor_signal(volumes: ImageSet, min_signal: float | None = None) -> DataFrame:
    """Return cells with the signal clipped to a positive floor (`floored`) and its log (`log_v`).

    The floor is `min_signal` if given, otherwise the subject's smallest positive value (1 if none).
    """
    tiles = volumes.load()
    if min_signal is None:
        min_positive_expr = (
            "coalesce(double(min(array_min(filter(data, v -> v > 0)))), 1D) AS lowest"
        )
        floors = stage(tiles.groupBy(*SUBJECT_KEYS).agg(expr(min_positive_expr)))
        tiles = tiles.join(floors.side(), SUBJECT_KEYS)
    else:
        tiles = tiles.withColumn("lowest", lit(float(min_signal)))
    cells = to_cells(tiles, [*VOLUME_KEYS, "lowest"], XYZ, v="data")
    floored = cells.selectExpr(
        *VOLUME_KEYS, *XYZ, "if(v < lowest, lowest, v) AS floored"
    )
    return floored.withColumn("log_v", ln("floored"))


def compute_head_positions(volumes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each whole volume's shape, mean intensity and centre of mass, to track head motion.

    `n_finite` counts the non-missing values and `mean_v` is their mean. `cx`, `cy` and `cz` are
    weighted by the positive values, and are null if there are none.
    """

    def summarize_volume(volume):
        values = get_plane_array(volume).astype(float)
        finite = values[~np.isnan(values)]
        weights = np.fmax(values, 0)
        profiles = weights.sum((1, 2)), weights.sum((0, 2)), weights.sum((0, 1))
        centroid = [
            profile / profile.sum() @ np.arange(len(profile))
            for profile in profiles
            if profile.any()
        ]
        mean = finite.mean() if finite.size else None
        yield *volume.shape, finite.size, mean, *(centroid or [None] * len(XYZ))

    output_schema = """nx int, ny int, nz int, n_finite bigint, mean_v double,
                 cx double, cy double, cz double"""
    return map_rows(
        volumes.select(*keys, "shape", "data"), summarize_volume, output_schema, keys
    )
