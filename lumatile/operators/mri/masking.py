"""Brain extraction: average the unweighted volumes, smooth, threshold and dilate.

A mask is a table of boolean tiles, split into cubes of the standard side length.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lumatile.model import SUBJECT_KEYS, VOLUME_KEYS, XYZ
from lumatile.operators.arrow import GEOMETRY_COLUMNS, map_rows
from lumatile.operators.staging import broadcast_if_small, salted_join, stage
from lumatile.operators.stencils import grey_dilation, median_filter
from lumatile.operators.threshold import otsu_threshold, with_value_range
from lumatile.operators.tiles import (
    BOX_SCHEMA,
    CUBE_SIDE,
    cube_grid,
    cut_tiles,
    mean_tiles,
    pad_tile,
    to_cells,
    trim_halo,
)

MASK_SCHEMA = f"subject_id bigint, extent array<int>, {BOX_SCHEMA}, data array<boolean>"


def mean_b0(unweighted: DataFrame, halo: int = 0, side: int = CUBE_SIDE) -> DataFrame:
    """Average each subject's unweighted volumes into tiles, with the volume count in `n_images`."""
    return mean_tiles(unweighted, SUBJECT_KEYS, cube_grid(side), halo)


def compute_smoothed_b0(
    unweighted: DataFrame,
    radius: int = 4,
    passes: int = 2,
    halo: int = 0,
    side: int = CUBE_SIDE,
) -> DataFrame:
    """Smooth the mean unweighted image with a multi-pass median filter.

    The halo for all passes is taken from the partial sums, so only the mean requires a shuffle.
    """
    means = mean_b0(unweighted, radius * passes + halo, side)
    return median_filter(means.drop("n_images"), radius, passes, halo)


def brain_masks(
    unweighted: DataFrame,
    radius: int = 4,
    passes: int = 2,
    dilate: int = 1,
    side: int = CUBE_SIDE,
) -> DataFrame:
    """Compute each subject's brain mask from its unweighted volumes.

    Thresholding followed by binary dilation is equivalent to greyscale dilation followed by
    thresholding. Dilation therefore runs first, before the threshold is known, which leaves only
    an element-wise comparison afterwards.
    """

    def dilate_tile(tile):
        padded = pad_tile(tile, dilate, "symmetric")
        yield trim_halo(padded, dilate), grey_dilation(padded, dilate)

    smoothed = compute_smoothed_b0(unweighted, radius, passes, dilate, side)
    output_schema = "data array<double>, reach array<double>"
    tiles = stage(
        map_rows(
            smoothed, dilate_tile, output_schema, [*SUBJECT_KEYS, *GEOMETRY_COLUMNS]
        )
    )
    thresholds = broadcast_if_small(
        otsu_threshold(with_value_range(tiles.table, SUBJECT_KEYS), SUBJECT_KEYS),
        tiles.rows,
    )
    mask_expr = "transform(reach, v -> v > threshold) AS data"
    return tiles.table.join(thresholds, SUBJECT_KEYS).selectExpr(
        *SUBJECT_KEYS, *GEOMETRY_COLUMNS, mask_expr
    )


def join_masks(tiles: DataFrame, masks: DataFrame) -> DataFrame:
    """Join each volume tile to the matching tile of its subject's mask, added as plane `inside`.

    Masks grow with the number of subjects, so they are not broadcast. Salting the join key
    spreads the volumes of a long scan over many tasks.
    """
    mask_tiles = masks.select(*SUBJECT_KEYS, "origin", col("data").alias("inside"))
    return salted_join(tiles, mask_tiles, [*SUBJECT_KEYS, "origin"], "vol")


def apply_mask(
    volumes: DataFrame, masks: DataFrame, side: int = CUBE_SIDE
) -> DataFrame:
    """Return volume cells for subjects that have a mask, with values outside the mask set to 0."""
    tiles = join_masks(cut_tiles(volumes, cube_grid(side)), masks)
    cells = to_cells(tiles, VOLUME_KEYS, XYZ, inside="inside", v="data")
    return cells.withColumn("v", expr("if(inside, v, 0D)"))


def count_mask_voxels(masks: DataFrame, *group_columns: str) -> DataFrame:
    """Count each subject's total voxels (`n_voxels`) and voxels inside the mask (`n_inside`)."""
    return masks.groupBy(*SUBJECT_KEYS, *group_columns).agg(
        expr("sum(size(data)) AS n_voxels"),
        expr("sum(size(array_remove(data, false))) AS n_inside"),
    )
