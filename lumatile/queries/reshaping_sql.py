"""DuckDB SQL for the queries in `reshaping`."""

from lumatile.queries.inputs_sql import (
    IS_GOOD_PIXEL,
    STITCHED_PIXELS,
    VOXELS,
    WARP_PIXELS,
)


def repeat_per_axis(template: str, separator: str = ", ") -> str:
    """Repeat a SQL fragment for the x, y and z axes, replacing `#` with the axis name."""
    return separator.join(template.replace("#", axis) for axis in "xyz")


def voxels_in_blocks_sql(blocks_per_axis: int) -> str:
    last_block = blocks_per_axis - 1
    return f"""
        SELECT *,
               {repeat_per_axis(f"if(n# < {blocks_per_axis}, {last_block}, least(# // (n# // {blocks_per_axis}), {last_block})) AS b_#")},
               {repeat_per_axis(f"b_# * (n# // {blocks_per_axis}) AS #0")},
               {repeat_per_axis(f"if(b_# = {last_block}, n# - #0, n# // {blocks_per_axis}) AS size_#")},
               (b_x * {blocks_per_axis} + b_y) * {blocks_per_axis} + b_z AS block_id
        FROM ({VOXELS})
    """


INDEX_IN_BLOCK = "((x - x0) * size_y + y - y0) * size_z + z - z0"

CROP_CENTER = f"""
    SELECT subject_id, vol, {repeat_per_axis("c.# - n# // 4 AS #")}, v
    FROM ({VOXELS}) c
    WHERE vol < 16 AND {repeat_per_axis("c.# >= n# // 4 AND c.# < 3 * n# // 4", " AND ")}
"""

TRANSPOSE_VOLUMES = f"""
    SELECT subject_id, vol, (z::BIGINT * nx + x) * ny + y AS pos, pos // ny AS row_no,
           (pos % ny)::INT AS col_no, v
    FROM ({VOXELS})
"""

SPLIT_BLOCKS = f"""
    SELECT subject_id, vol, block_id, x0, y0, z0, size_x, size_y, size_z,
           sum(({INDEX_IN_BLOCK} + 1) * v) AS checksum
    FROM ({voxels_in_blocks_sql(4)}) GROUP BY ALL
"""

ASSEMBLE_BLOCKS = f"""
    SELECT subject_id, x, y, z, block_id, {repeat_per_axis("# - #0 AS local_#")}, avg(v) AS mean_v
    FROM ({voxels_in_blocks_sql(10)}) GROUP BY ALL
"""

RETILE_SCANS = f"""
    SELECT subject_id, x0, y0, z0, size_x, size_y, size_z, n_vols::INT AS n_vols,
           sum((({INDEX_IN_BLOCK}) * n_vols + place + 1) * v) AS checksum
    FROM (SELECT *, {repeat_per_axis("# // 5 * 5 AS #0")}, {repeat_per_axis("least(5, n# - #0) AS size_#")}
          FROM ({VOXELS}))
    GROUP BY ALL
"""

VOXEL_SERIES = f"""
    SELECT subject_id, x, y, z, count(*)::INT AS n_vols, arg_min(v, vol) AS first_v,
           arg_max(v, vol) AS last_v, sum((place + 1) * v) AS checksum
    FROM ({VOXELS}) GROUP BY ALL
"""

HALO_TILES = f"""
    WITH cores AS (
        SELECT DISTINCT nx, ny, nz, {repeat_per_axis("# // 8 * 8 AS #0")},
               {repeat_per_axis("least(8, n# - #0) + 10 AS size_#")}
        FROM ({VOXELS})
    ),
    entries AS (
        SELECT *, x0 - 5 + n // (size_y * size_z) AS at_x, y0 - 5 + n // size_z % size_y AS at_y,
               z0 - 5 + n % size_z AS at_z,
               {repeat_per_axis("n# - 1 - abs(abs(at_#) % (2 * n# - 2) - (n# - 1)) AS #")}
        FROM (SELECT *, unnest(range(size_x * size_y * size_z)) AS n FROM cores)
    ),
    sums AS (
        SELECT subject_id, vol, x0, y0, z0, count(*)::INT AS n_values, sum((n + 1) * v) AS mirror,
               sum(if({repeat_per_axis("at_# = #", " AND ")}, (n + 1) * v, 0)) AS zero
        FROM entries JOIN ({VOXELS}) USING (nx, ny, nz, x, y, z) GROUP BY ALL
    )
    SELECT subject_id, vol, x0, y0, z0, unnest(['zero', 'mirror']) AS padding, n_values,
           unnest([zero, mirror]) AS checksum
    FROM sums
"""

STITCH_PATCHES = STITCHED_PIXELS

PIXELS_TO_TILES = f"""
    SELECT visit, grid_x // 10 AS tile_x, grid_y // 10 AS tile_y, count(*)::INT AS n_filled,
           sum((10 * (grid_y % 10) + grid_x % 10 + 1) * v) AS checksum
    FROM ({STITCHED_PIXELS}) GROUP BY ALL
"""

STACK_VISITS = f"""
    SELECT dense_rank() OVER (ORDER BY visit) AS t, px, py, x, y, visit, v
    FROM ({WARP_PIXELS}) QUALIFY isfinite(v)
"""

MERGE_SPARSE_WARPS = f"""
    SELECT px, py, x, y, visit, v, variance, mask, count(*) OVER pixel AS n_candidates
    FROM ({WARP_PIXELS}) WHERE {IS_GOOD_PIXEL}
    WINDOW pixel AS (PARTITION BY px, py, x, y)
    QUALIFY visit = max(visit) OVER pixel
"""
