"""Cropping, tiling, rechunking and merging arrays. Tile contents are reported as checksums."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col, expr, flatten, lit, size

from lumatile.functions.indexing import components
from lumatile.functions.pixels import is_good
from lumatile.model import PATCH_PIXEL_KEYS, SUBJECT_KEYS, VOLUME_KEYS, XYZ
from lumatile.operators import cells, tiles
from lumatile.operators.sky import patches
from lumatile.operators.sky.coadd import select_finite_samples
from lumatile.operators.tiles import checksum
from lumatile.queries.inputs import SKY_MAP, read_volumes
from lumatile.session import new_work_folder
from lumatile.sources.store import clustered_by_patch, save
from lumatile.sources.tables import read_table

ORIGIN_COLUMNS = ["x0", "y0", "z0"]
SIZE_COLUMNS = ["size_x", "size_y", "size_z"]
EXTENT_COLUMNS = ["nx", "ny", "nz"]


def crop_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crop volumes 0-15 of each scan to the central half of every spatial axis."""
    volumes = read_volumes(spark, data_dir).where(col("vol") < 16).load()
    bounds = {
        axis: (expr(f"n{axis} div 4"), expr(f"3L * n{axis} div 4")) for axis in XYZ
    }
    return cells.subarray(_to_cells_with_extent(volumes), bounds).drop(*EXTENT_COLUMNS)


def transpose_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose each volume to axis order (z, x, y) and reshape it to a matrix with ny columns."""
    voxels = _to_cells_with_extent(read_volumes(spark, data_dir).load())
    matrix_shape = {"row_no": expr("nz * nx"), "col_no": "ny"}
    reshaped = cells.reshape(voxels, {"z": "nz", "x": "nx", "y": "ny"}, matrix_shape)
    return reshaped.selectExpr(
        *VOLUME_KEYS, "pos", "bigint(row_no) AS row_no", "col_no", "v"
    )


def split_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each volume into a 4 x 4 x 4 grid of blocks."""
    blocks = tiles.split_blocks(read_volumes(spark, data_dir).load(), parts=4)
    bbox_cols = components("origin", ORIGIN_COLUMNS) + components("shape", SIZE_COLUMNS)
    return blocks.select(
        *VOLUME_KEYS, "block_id", *bbox_cols, checksum("data").alias("checksum")
    )


def assemble_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each scan's volumes on a 10 x 10 x 10 block grid and restore global coordinates."""
    means = tiles.mean_tiles(
        read_volumes(spark, data_dir).load(), SUBJECT_KEYS, tiles.block_grid(10)
    )
    blocks = tiles.with_block_id(means, parts=10)
    voxels = tiles.to_cells(
        blocks, [*SUBJECT_KEYS, "block_id", "origin"], XYZ, mean_v="data"
    )
    local_coords = [
        f"{axis} - origin[{i}] AS local_{axis}" for i, axis in enumerate(XYZ)
    ]
    return voxels.selectExpr(*SUBJECT_KEYS, *XYZ, "block_id", *local_coords, "mean_v")


def retile_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each scan as chunks of 5 x 5 x 5 voxels that span all its volumes."""
    volumes = read_volumes(spark, data_dir).load()
    chunks = tiles.gather_tiles(volumes, SUBJECT_KEYS, "vol", tiles.cube_grid(5))
    saved_chunks = save(
        chunks.withColumn("data", flatten("data")), new_work_folder(spark, "chunks")
    )
    bbox_cols = components("origin", ORIGIN_COLUMNS) + components("shape", SIZE_COLUMNS)
    summary_cols = size("members").alias("n_vols"), checksum("data").alias("checksum")
    return saved_chunks.select(*SUBJECT_KEYS, *bbox_cols, *summary_cols)


def voxel_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each voxel's signal in volume order and return a summary of the series."""
    volumes = read_volumes(spark, data_dir).with_depth(SUBJECT_KEYS)
    with_tile_size = volumes.label(side=tiles.cube_side_expr("depth")).load()
    chunks = tiles.gather_tiles(
        with_tile_size, SUBJECT_KEYS, "vol", tiles.cube_grid("side")
    )
    return tiles.to_series(chunks, SUBJECT_KEYS, XYZ).select(
        *SUBJECT_KEYS,
        *XYZ,
        size("series").alias("n_vols"),
        expr("double(element_at(series, 1)) AS first_v"),
        expr("double(element_at(series, -1)) AS last_v"),
        checksum("series").alias("checksum"),
    )


def halo_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each volume into 8 x 8 x 8 tiles plus a 5-voxel halo, with zero and mirror padding."""
    volumes = read_volumes(spark, data_dir).load()
    zero_padded, mirror_padded = (
        tiles.cut_tiles(volumes, tiles.cube_grid(8), halo=5, padding=padding).select(
            *VOLUME_KEYS,
            *components("origin", ORIGIN_COLUMNS),
            lit(padding).alias("padding"),
            size("data").alias("n_values"),
            checksum("data").alias("checksum"),
        )
        for padding in ("zero", "mirror")
    )
    return zero_padded.union(mirror_padded)


def stitch_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the finite inner pixels of all warps to sky grid coordinates."""
    samples = select_finite_samples(read_table(spark, data_dir, "warp_pixels"))
    return patches.stitch_patches(samples, SKY_MAP).select(
        "visit", "grid_x", "grid_y", "v"
    )


def pixels_to_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each visit's stitched pixels as dense 10 x 10 tiles."""
    tile_size = 10
    axes = ["grid_y", "grid_x"]
    extent = [SKY_MAP.size, SKY_MAP.size]
    pixels = stitch_patches(spark, data_dir).withColumn("v", col("v").cast("float"))
    dense_tiles = tiles.pack_cells(pixels, ["visit"], axes, extent, tile_size, data="v")
    saved_tiles = save(dense_tiles, new_work_folder(spark, "tiles"))
    return saved_tiles.select(
        "visit",
        expr(f"int(origin[1] div {tile_size}) AS tile_x"),
        expr(f"int(origin[0] div {tile_size}) AS tile_y"),
        size(array_compact("data")).alias("n_filled"),
        checksum("data").alias("checksum"),
    )


def stack_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack all warps along a new 1-based visit axis `t` and store them clustered by patch."""
    stacked = cells.stack(
        read_table(spark, data_dir, "warp_pixels"), "visit", "t", start=1
    )
    samples = select_finite_samples(stacked).select(
        "t", *PATCH_PIXEL_KEYS, "visit", "v"
    )
    return save(samples, new_work_folder(spark, "stack"), clustered_by_patch(SKY_MAP))


def merge_sparse_warps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each patch's warps into one image, keeping the latest good pixel at each position."""
    good_pixels = read_table(spark, data_dir, "warp_pixels").where(is_good())
    cast_pixels = good_pixels.withColumns(
        {name: col(name).cast("double") for name in ("v", "variance")}
    )
    return cells.merge(
        cast_pixels, PATCH_PIXEL_KEYS, "visit", ["v", "variance", "mask"]
    )


def _to_cells_with_extent(volumes: DataFrame) -> DataFrame:
    with_extent = volumes.select("*", *components("extent", EXTENT_COLUMNS))
    return tiles.to_cells(with_extent, [*VOLUME_KEYS, *EXTENT_COLUMNS], XYZ, v="data")
