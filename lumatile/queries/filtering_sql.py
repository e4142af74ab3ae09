"""DuckDB SQL for the queries in `filtering`."""

from lumatile.queries.inputs_sql import EXPOSURE_PIXELS, MEAN_IMAGES, VOXELS, offsets
from lumatile.queries.reshaping_sql import repeat_per_axis


def neighbour_sums_sql(offset_filter: str) -> str:
    """Build SQL that adds `total`, each voxel's sum over 3 x 3 x 3 offsets matching `offset_filter`."""
    return f"""
        WITH cells AS ({VOXELS})
        SELECT * FROM cells JOIN (
            SELECT subject_id, vol, {repeat_per_axis("c.# + d# AS #")}, sum(v) AS total
            FROM cells c, {offsets(1, "dx", "dy", "dz")} WHERE {offset_filter} GROUP BY ALL
        ) USING (subject_id, vol, x, y, z)
    """


def median_pass_sql(image: str) -> str:
    mirrored_index = (
        "(n# - 0.5 - abs((c.# + d# + 8 * n#) % (2 * n#) - n# + 0.5))::INT AS #"
    )
    return f"""
        WITH image AS ({image}),
        taps AS (
            SELECT subject_id, {repeat_per_axis("c.# AS at_#")}, {repeat_per_axis(mirrored_index)}
            FROM image c, {offsets(4, "dx", "dy", "dz")}
        )
        SELECT subject_id, nx, ny, nz, {repeat_per_axis("at_# AS #")}, median(v) AS v
        FROM taps JOIN image USING (subject_id, x, y, z) GROUP BY ALL
    """


def otsu_thresholds_sql(cells: str, keys: str) -> str:
    return f"""
        WITH ranged AS (
            SELECT {keys}, v, min(v) OVER image AS lo, max(v) OVER image AS hi
            FROM ({cells}) WINDOW image AS (PARTITION BY {keys})
        ),
        histogram AS (
            SELECT {keys}, lo, hi, count(*) AS n,
                   if(lo = hi, 0, least(floor(256 * (v - lo) / (hi - lo)), 255)) AS k
            FROM ranged GROUP BY ALL
        ),
        cuts AS (
            SELECT {keys}, k, lo + (k + 0.5) * (hi - lo) / 256 AS threshold,
                   sum(n) OVER dark AS n0, sum(n * k) OVER dark / n0 AS m0,
                   sum(n) OVER bright AS n1, sum(n * k) OVER bright / n1 AS m1
            FROM histogram
            WINDOW dark AS (PARTITION BY {keys} ORDER BY k),
                   bright AS (PARTITION BY {keys} ORDER BY k
                              ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
        )
        SELECT {keys}, first(threshold ORDER BY n0 * n1 * (m0 - m1) ^ 2 DESC, k) AS threshold
        FROM cuts GROUP BY ALL
    """


CONVOLVE_EXPOSURES = f"""
    SELECT visit, ccd, (p.x + dx)::INT AS x, (p.y + dy)::INT AS y,
           sum([10, 1, 0][abs(dx) + abs(dy) + 1] * if(isfinite(v), v, 0)) AS filtered
    FROM ({EXPOSURE_PIXELS}) p, {offsets(1, "dx", "dy")}
    WHERE p.x + dx BETWEEN 0 AND width - 1 AND p.y + dy BETWEEN 0 AND height - 1
    GROUP BY ALL
"""

BOX_SUM = f"SELECT subject_id, vol, x, y, z, total AS box_total FROM ({neighbour_sums_sql('true')})"

ESTIMATE_NOISE = f"""
    SELECT subject_id, vol, sqrt(avg(6 / 7 * (v - total / 6) ^ 2)) AS sigma
    FROM ({neighbour_sums_sql("abs(dx) + abs(dy) + abs(dz) = 1")}) GROUP BY ALL
"""

MEDIAN_FILTER = f"""
    SELECT subject_id, x, y, z, v AS smoothed FROM ({median_pass_sql(median_pass_sql(MEAN_IMAGES))})
"""

OTSU_THRESHOLD = f"""
    SELECT subject_id, vol, threshold, count(*) FILTER (v > threshold) AS n_above
    FROM ({VOXELS}) JOIN ({otsu_thresholds_sql(VOXELS, "subject_id, vol")}) USING (subject_id, vol)
    GROUP BY ALL
"""
