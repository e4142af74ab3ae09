"""DuckDB SQL for the queries in `custom`."""

from lumatile.queries.exposures_sql import (
    MOSAIC_COADD,
    SUBTRACTED_PIXELS,
    mosaics,
    warp_sql,
)
from lumatile.queries.filtering_sql import ESTIMATE_NOISE
from lumatile.queries.inputs_sql import (
    EXPOSURE_PIXELS,
    GRADIENTS,
    IS_INNER_PIXEL,
    VOXELS,
    offsets,
)
from lumatile.queries.reshaping_sql import voxels_in_blocks_sql
from lumatile.queries.stacking_sql import sky_sources_sql

FLAT_MAP_SLICES = f"""
    WITH bright AS (
        SELECT subject_id, vol, z, avg(v) AS slice_mean, max(v) AS slice_max
        FROM ({VOXELS}) GROUP BY subject_id, vol, z
        QUALIFY slice_max > max(slice_max) OVER (PARTITION BY subject_id, vol) / 2
    )
    SELECT subject_id, vol,
           (row_number() OVER (PARTITION BY subject_id, vol ORDER BY z) - 1)::INT AS piece_no,
           z, slice_mean, slice_max
    FROM bright
"""

REDUCE_VOLUMES = f"""
    SELECT subject_id, x, y, z, coalesce(sum(jump), 0) AS total_jump, max(jump) AS max_jump,
           first(vol ORDER BY jump DESC, vol) FILTER (jump IS NOT NULL) AS jump_vol
    FROM (SELECT *, abs(v - lag(v) OVER (PARTITION BY subject_id, i ORDER BY vol)) AS jump
          FROM ({VOXELS}))
    GROUP BY ALL
"""

MERGE_VOLUME_STATES = f"""
    SELECT subject_id, is_b0, x, y, z, count(*)::INT AS n_vols, avg(v) AS mean_v,
           var_samp(v) AS variance_v
    FROM ({VOXELS}) JOIN ({GRADIENTS}) USING (subject_id, vol)
    GROUP BY ALL
"""

MAP_TILES_WITH_HALO = f"""
    SELECT visit, ccd, (p.x + dx)::INT AS x, (p.y + dy)::INT AS y,
           max(v) FILTER (isfinite(v)) - min(v) FILTER (isfinite(v)) AS local_range
    FROM ({EXPOSURE_PIXELS}) p, {offsets(1, "dx", "dy")}
    WHERE p.x + dx BETWEEN 0 AND width - 1 AND p.y + dy BETWEEN 0 AND height - 1
    GROUP BY ALL
"""

SQL_IMAGE_FUNCTIONS = f"""
    WITH blocks AS (
        SELECT subject_id, vol, block_id, avg(v) AS mean FROM ({voxels_in_blocks_sql(4)}) GROUP BY ALL
    )
    SELECT * FROM (SELECT subject_id, count(*)::INT AS n_vols, avg(sigma) AS mean_sigma
                   FROM ({ESTIMATE_NOISE}) GROUP BY ALL)
    JOIN (SELECT subject_id, count(*) AS n_blocks, max(mean) AS max_block_mean
          FROM blocks GROUP BY ALL) USING (subject_id)
"""

SQL_SURVEY_DEPTH = f"""
    WITH overlaid AS MATERIALIZED ({mosaics(warp_sql(SUBTRACTED_PIXELS))}),
    stacked AS MATERIALIZED ({MOSAIC_COADD})
    SELECT px, py, n_pixels, max_visits, limiting_mag, coalesce(n, 0) AS n_sources,
           coalesce(flux, 0) AS source_flux
    FROM (SELECT px, py, count(*) AS n_pixels, max(n_visits) AS max_visits,
                 2.5 * log10(6e10 / 5 / sqrt(avg(variance))) AS limiting_mag
          FROM stacked WHERE {IS_INNER_PIXEL} GROUP BY ALL)
    LEFT JOIN (SELECT px, py, count(*) AS n, sum(flux) AS flux
               FROM ({sky_sources_sql("FROM stacked")}) GROUP BY ALL) USING (px, py)
"""
