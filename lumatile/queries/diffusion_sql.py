"""DuckDB SQL for the queries in `diffusion` that do not require denoising or linear algebra."""

from lumatile.queries.filtering_sql import MEDIAN_FILTER, otsu_thresholds_sql
from lumatile.queries.inputs_sql import GRADIENTS, MEAN_IMAGES, VOXELS, offsets

SELECT_B0_VOLUMES = f"""
    SELECT subject_id, (dense_rank() OVER (PARTITION BY subject_id ORDER BY vol) - 1)::INT AS b0_no,
           x, y, z, vol, v
    FROM ({VOXELS}) JOIN ({GRADIENTS}) USING (subject_id, vol) WHERE is_b0
"""

MEAN_B0 = f"SELECT subject_id, x, y, z, n_b0, v AS mean_v FROM ({MEAN_IMAGES})"

BRAIN_MASK = f"""
    WITH smooth AS MATERIALIZED (SELECT *, smoothed AS v FROM ({MEDIAN_FILTER})),
    marked AS (
        SELECT DISTINCT subject_id, s.x + dx AS x, s.y + dy AS y, s.z + dz AS z, true AS mark
        FROM smooth s JOIN ({otsu_thresholds_sql("FROM smooth", "subject_id")}) USING (subject_id),
             {offsets(1, "dx", "dy", "dz")}
        WHERE v > threshold AND abs(dx) + abs(dy) + abs(dz) <= 1
    )
    SELECT subject_id, x::INT AS x, y::INT AS y, z::INT AS z, mark IS NOT NULL AS inside
    FROM smooth LEFT JOIN marked USING (subject_id, x, y, z)
"""

APPLY_BRAIN_MASK = f"""
    SELECT subject_id, vol, x, y, z, inside, if(inside, v, 0) AS v
    FROM ({VOXELS}) JOIN ({BRAIN_MASK}) USING (subject_id, x, y, z)
"""

FLOOR_LOG_SIGNAL = f"""
    SELECT subject_id, vol, x, y, z,
           greatest(v, coalesce(min(v) FILTER (v > 0) OVER (PARTITION BY subject_id), 1))
               AS floored,
           ln(floored) AS log_v
    FROM ({VOXELS})
"""

DESIGN_MATRIX = f"""
    SELECT subject_id, vol, -bval * gx ^ 2 AS bxx, -2 * bval * gx * gy AS bxy,
           -bval * gy ^ 2 AS byy, -2 * bval * gx * gz AS bxz, -2 * bval * gy * gz AS byz,
           -bval * gz ^ 2 AS bzz, -1::DOUBLE AS intercept
    FROM ({GRADIENTS})
"""

SIGNAL_DESIGN_PRODUCT = f"""
    SELECT subject_id, x, y, z, col_no::INT AS col_no, sum(ln(greatest(v, 1)) * entry) AS product
    FROM ({VOXELS}) JOIN (
        SELECT subject_id, vol, unnest(range(7)) AS col_no,
               unnest([bxx, bxy, byy, bxz, byz, bzz, intercept]) AS entry
        FROM ({DESIGN_MATRIX})
    ) USING (subject_id, vol)
    GROUP BY ALL
"""
