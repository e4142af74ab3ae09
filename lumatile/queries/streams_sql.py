"""DuckDB SQL for the final results of the queries in `streams`."""

from lumatile.queries.diffusion_sql import MEAN_B0
from lumatile.queries.inputs_sql import IS_CLEAN_PIXEL, WARP_HEADERS, WARP_PIXELS

STREAM_NIGHTLY_INTAKE = """
    SELECT (observed_at - INTERVAL 12 HOUR)::DATE AS night,
           coalesce(pointing, 'unknown') AS pointing,
           count(DISTINCT upload_id) AS n_uploads, count(DISTINCT (visit, ccd)) AS n_exposures,
           count(DISTINCT upload_id) FILTER (uploaded_at > observed_at + INTERVAL 24 HOUR) AS n_late
    FROM ccd_exposures WHERE observed_at IS NOT NULL GROUP BY ALL
"""

STREAM_RUNNING_COADD = f"""
    SELECT px, py, x, y, count(*) AS n_visits, sum(w * s * v) / sum(w) AS v, 1 / sum(w) AS variance
    FROM (SELECT *, 6e10 / flux_mag0 AS s, 1 / (s * s * variance) AS w
          FROM ({WARP_PIXELS}) JOIN ({WARP_HEADERS}) USING (visit, px, py)
          WHERE {IS_CLEAN_PIXEL} AND isfinite(flux_mag0) AND flux_mag0 > 0)
    GROUP BY ALL
"""

STREAM_MEAN_B0 = MEAN_B0
