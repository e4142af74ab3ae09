"""DuckDB SQL for the exact queries in `stacking`."""

from lumatile.queries.formats_sql import CSV_FIELDS, NON_FINITE_PATTERN, index
from lumatile.queries.inputs_sql import (
    IS_CLEAN_PIXEL,
    IS_INNER_PIXEL,
    STITCHED_PIXELS,
    WARP_HEADERS,
    WARP_PIXELS,
    number,
    offsets,
)


def clip_pass_sql(samples: str, pixel_keys: str) -> str:
    """Build SQL for one sigma-clipping pass, adding per-pixel mean m, stddev s and a `kept` flag."""
    return f"""
        SELECT *, avg(v) OVER pixel AS m, stddev_samp(v) OVER pixel AS s,
               min(v) OVER pixel < max(v) OVER pixel AND abs(v - m) < 5 * s AS kept
        FROM ({samples}) WINDOW pixel AS (PARTITION BY {pixel_keys})
    """


def survivors(samples: str, pixel_keys: str) -> str:
    return f"SELECT * EXCLUDE (m, s, kept) FROM ({clip_pass_sql(samples, pixel_keys)}) WHERE kept"


def visit_weights_sql(pixels: str) -> str:
    retained = f"""SELECT visit, px, py, variance, count(*) OVER (PARTITION BY visit, px, py) AS n_clean
               FROM ({pixels}) WHERE {IS_CLEAN_PIXEL}"""
    for _ in range(2):
        retained = f"""
            SELECT * FROM ({retained}) WINDOW warp AS (PARTITION BY visit, px, py)
            QUALIFY min(variance) OVER warp = max(variance) OVER warp
                 OR abs(variance - avg(variance) OVER warp) <= 3 * stddev_samp(variance) OVER warp
        """
    return f"""SELECT visit, px, py, n_clean, count(*) AS n_used, 1 / avg(variance) AS weight
               FROM ({retained}) GROUP BY ALL"""


def contributing(pixels: str, headers: str) -> str:
    return f"""
        SELECT *, 6e10 / flux_mag0 AS s
        FROM ({visit_weights_sql(pixels)}) JOIN ({headers}) USING (visit, px, py)
        WHERE isfinite(flux_mag0) AND flux_mag0 > 0
    """


def coadd(pixels: str, headers: str) -> str:
    return f"""
        SELECT px, py, x, y, count(*) AS n_visits, sum(weight * s * v) / sum(weight) AS v,
               sum(weight ^ 2 * s ^ 2 * variance) / sum(weight) ^ 2 AS variance
        FROM (SELECT * FROM ({pixels}) WHERE {IS_CLEAN_PIXEL})
        JOIN ({contributing(pixels, headers)}) USING (visit, px, py)
        GROUP BY ALL
    """


def footprints_sql(pixels: str, image_keys: str, snr_sql: str = "") -> str:
    """Build SQL that thresholds pixels (x, y, v, variance) by SNR and labels connected components.

    `image_keys` must include `width`. `snr_sql` computes `snr` from the `present` CTE and defaults
    to a Gaussian filter with sigma 1.
    """
    gaussian_snr_sql = f"""
        SELECT {image_keys}, p.x + dx AS x, p.y + dy AS y,
               sum(exp(-(dx * dx + dy * dy) / 2) * v)
               / sqrt(sum(exp(-(dx * dx + dy * dy)) * variance)) AS snr
        FROM present p, {offsets(2, "dx", "dy")} GROUP BY ALL
    """
    return f"""
        WITH RECURSIVE present AS MATERIALIZED (SELECT {image_keys}, x, y, v, variance FROM ({pixels})),
        significant AS MATERIALIZED (
            SELECT *, y::BIGINT * width + x AS number
            FROM present JOIN ({snr_sql or gaussian_snr_sql}) USING ({image_keys}, x, y) WHERE snr > 5
        ),
        touching AS MATERIALIZED (
            SELECT {image_keys}, here, number AS there
            FROM (SELECT {image_keys}, number AS here, s.x + dx AS x, s.y + dy AS y
                  FROM significant s, {offsets(1, "dx", "dy")})
            JOIN significant USING ({image_keys}, x, y)
        ),
        reached AS (
            SELECT {image_keys}, here, here AS start FROM touching GROUP BY ALL HAVING min(there) = here
            UNION
            SELECT {image_keys}, there, start FROM reached JOIN touching USING ({image_keys}, here)
        )
        SELECT * FROM significant
        JOIN (SELECT {image_keys}, here AS number, min(start) AS source_id FROM reached GROUP BY ALL)
        USING ({image_keys}, number)
    """


def measures(footprints: str, source_keys: str) -> str:
    return f"""
        SELECT {source_keys}, first(x ORDER BY v DESC, number) AS peak_x,
               first(y ORDER BY v DESC, number) AS peak_y, count(*)::INT AS area, sum(v) AS flux,
               sqrt(sum(variance)) AS flux_err, max(v) AS peak, max(mx) AS cx, max(my) AS cy,
               sum(w * (x - mx) ^ 2) / sum(w) AS mxx, sum(w * (y - my) ^ 2) / sum(w) AS myy,
               sum(w * (x - mx) * (y - my)) / sum(w) AS mxy
        FROM (SELECT *, greatest(v, 0) AS w,
                     sum(w * x) OVER source / nullif(sum(w) OVER source, 0) AS mx,
                     sum(w * y) OVER source / nullif(sum(w) OVER source, 0) AS my
              FROM ({footprints}) WINDOW source AS (PARTITION BY {source_keys}))
        GROUP BY ALL
    """


def deblend_sql(footprints: str, image_keys: str) -> str:
    """Build SQL that adds child_id (its source's nearest peak) and n_children to each pixel."""
    return f"""
        WITH found AS MATERIALIZED ({footprints}),
        beaten AS (
            SELECT {image_keys}, p.number FROM found p JOIN found n USING ({image_keys}, source_id)
            WHERE abs(n.x - p.x) <= 1 AND abs(n.y - p.y) <= 1
              AND (n.snr > p.snr OR n.snr = p.snr AND n.number < p.number)
        ),
        peaks AS (FROM found ANTI JOIN beaten USING ({image_keys}, number))
        SELECT f.*, count(*)::INT AS n_children,
               first(p.number ORDER BY (p.x - f.x) ^ 2 + (p.y - f.y) ^ 2, p.number) AS child_id
        FROM found f JOIN peaks p USING ({image_keys}, source_id) GROUP BY ALL
    """


def sky_footprints_sql(coadd_pixels: str, snr_sql: str = "") -> str:
    stitched_pixels = f"""SELECT 98000 AS width, 20 * px + c.x - 1 AS x, 20 * py + c.y - 1 AS y, v, variance
                 FROM (SELECT * FROM ({coadd_pixels}) WHERE {IS_INNER_PIXEL}) c"""
    return footprints_sql(stitched_pixels, "width", snr_sql)


def sky_sources_sql(coadd_pixels: str) -> str:
    return f"""
        SELECT source_id, (peak_x // 20)::INT AS px, (peak_y // 20)::INT AS py,
               * EXCLUDE (source_id, peak_x, peak_y)
        FROM ({measures(sky_footprints_sql(coadd_pixels), "source_id")})
    """


PATCH_PIXEL = "px, py, x, y"
GRID_PIXEL = "grid_x, grid_y"
SAMPLES = f"SELECT visit, px, py, x, y, v FROM ({WARP_PIXELS}) WHERE isfinite(v)"

PIXEL_STATISTICS = f"""
    SELECT px, py, x, y, count(f) AS n_samples, avg(f) AS mean_v, stddev_samp(f) AS stdev_v,
           min(f) AS min_v, max(f) AS max_v, sum(f) AS sum_v
    FROM (SELECT *, if(isfinite(v), v, NULL) AS f FROM ({WARP_PIXELS})) GROUP BY ALL
"""

MASK_PLANE_COUNTS = """
    SELECT px, py, plane, count(*) FILTER (flags & bit_value != 0) AS n_flagged,
           count(DISTINCT visit) FILTER (flags & bit_value != 0) AS n_visits,
           n_flagged / count(*) AS flagged_share
    FROM (SELECT *, coalesce(mask, 16) | if(isfinite(v), 0, 16) AS flags,
                 unnest(['BAD', 'SAT', 'EDGE', 'DETECTED', 'NO_DATA']) AS plane,
                 unnest([1, 2, 4, 8, 16]) AS bit_value
          FROM warp_pixels)
    GROUP BY px, py, plane
"""

SIGMA_CLIP_REJECTS = f"""
    SELECT visit, px, py, x, y, v, 1 AS pass_no, m AS mean_v, s AS stdev_v
    FROM ({clip_pass_sql(SAMPLES, PATCH_PIXEL)}) WHERE NOT kept
    UNION ALL
    SELECT visit, px, py, x, y, v, 2, m, s
    FROM ({clip_pass_sql(survivors(SAMPLES, PATCH_PIXEL), PATCH_PIXEL)}) WHERE NOT kept
"""

DUMPED_SAMPLES = f"""
    WITH parsed AS (
        SELECT file_id, line_no, {index("f[1]")} AS x, {index("f[2]")} AS y, {index("f[3]")} AS t,
               coalesce({number("f[4]")}, if(regexp_full_match(f[4], '{NON_FINITE_PATTERN}'), NULL, 0)) AS v
        FROM (SELECT *, {CSV_FIELDS} AS f FROM stack_lines) WHERE len(f) = 4
    )
    SELECT x, y, v FROM parsed WHERE x >= 1 AND y >= 1 AND t >= 1
    QUALIFY row_number() OVER (PARTITION BY x, y, t ORDER BY file_id DESC, line_no DESC) = 1
        AND v IS NOT NULL
"""

CLIPPED_COADD_FROM_CSV = f"""
    SELECT x, y, count(*) AS n_used, sum(v) AS coadd
    FROM ({survivors(survivors(DUMPED_SAMPLES, "x, y"), "x, y")}) GROUP BY ALL
"""

SAMPLES_WITH_COUNTS = f"""
    SELECT *, count(*) OVER (PARTITION BY {GRID_PIXEL}) AS n_samples FROM ({STITCHED_PIXELS})
"""

CLIPPED_COADD_FROM_WARPS = f"""
    SELECT grid_x, grid_y, n_samples, count(*) AS n_used, sum(v) AS coadd
    FROM ({survivors(survivors(SAMPLES_WITH_COUNTS, GRID_PIXEL), GRID_PIXEL)}) GROUP BY ALL
"""

CONVERGED_COADD = f"""
    WITH RECURSIVE states AS (
        SELECT px, py, x, y, count(*) AS n_samples, 0 AS n_rounds, list(v) AS remaining
        FROM ({SAMPLES}) GROUP BY ALL
        UNION ALL
        SELECT px, py, x, y, n_samples, n_rounds + 1,
               list_filter(remaining, lambda v: abs(v - m) <= 5 * s) AS kept
        FROM (SELECT *, list_avg(remaining) AS m, list_stddev_pop(remaining) AS s FROM states)
        WHERE len(kept) < len(remaining) AND list_min(remaining) < list_max(remaining)
    )
    SELECT px, py, x, y, n_samples, len(remaining) AS n_used, n_rounds, list_sum(remaining) AS coadd
    FROM states QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY px, py, x, y)
"""

VISIT_WEIGHTS = visit_weights_sql(WARP_PIXELS)

CONTRIBUTING_WARPS = contributing(WARP_PIXELS, WARP_HEADERS)

WEIGHTED_COADD = coadd(WARP_PIXELS, WARP_HEADERS)

COADD_MASKS = f"""
    SELECT px, py, x, y, count(used) AS n_used, count(saturated) AS n_saturated,
           coalesce(bit_or(mask) FILTER (used IS NOT NULL), 16)
           | if(sum(saturated) > 0.1 * (sum(saturated) + coalesce(sum(used), 0)), 2, 0) AS mask
    FROM (SELECT *, if({IS_CLEAN_PIXEL}, weight, NULL) AS used, if(mask & 2 != 0, weight, NULL) AS saturated
          FROM ({WARP_PIXELS}) LEFT JOIN ({CONTRIBUTING_WARPS}) USING (visit, px, py))
    GROUP BY px, py, x, y
"""

COADD_PSF = f"""
    SELECT px, py, dx::INT AS dx, dy::INT AS dy, sum(weight * k / total) / sum(weight) AS kernel_v,
           count(*) AS n_visits
    FROM (SELECT *, exp(-(dx * dx + dy * dy) / (2 * seeing ^ 2)) AS k,
                 sum(k) OVER (PARTITION BY visit, px, py) AS total
          FROM ({CONTRIBUTING_WARPS}), {offsets(4, "dx", "dy")}
          WHERE isfinite(seeing) AND seeing > 0)
    GROUP BY ALL
"""

DETECT_FOOTPRINTS = f"""
    SELECT x::INT AS grid_x, y::INT AS grid_y, source_id, snr
    FROM ({sky_footprints_sql(WEIGHTED_COADD)})
"""

MEASURE_SOURCES = sky_sources_sql(WEIGHTED_COADD)

DEBLEND_SOURCES = f"""
    SELECT child_id, source_id, n_children, count(*)::INT AS area, sum(v) AS flux
    FROM ({deblend_sql(sky_footprints_sql(WEIGHTED_COADD), "width")}) GROUP BY ALL
"""

FILTERED_BY_PATCH = f"""
    WITH usual AS (
        SELECT dx, dy, exp(-(dx * dx + dy * dy) / 2) AS g, g / sum(g) OVER () AS share
        FROM {offsets(4, "dx", "dy")}
    ),
    taps AS (
        SELECT x AS cx, y AS cy, cx + dx AS nx, cy + dy AS ny, coalesce(kernel_v, share) AS k
        FROM (SELECT *, x // 20 AS px, y // 20 AS py FROM present, usual)
        LEFT JOIN ({COADD_PSF}) USING (px, py, dx, dy)
    )
    SELECT width, cx AS x, cy AS y, sum(k * v) / sqrt(sum(k * k * variance)) AS snr,
           sum(k * v) / sum(k * k) AS psf_flux,
           sqrt(sum(k * k * variance)) / sum(k * k) AS psf_flux_err
    FROM taps JOIN present p ON p.x = nx AND p.y = ny GROUP BY width, cx, cy
"""

COADD_PSF_SOURCES = f"""
    WITH found AS MATERIALIZED ({sky_footprints_sql(WEIGHTED_COADD, FILTERED_BY_PATCH)})
    SELECT source_id, (peak_x // 20)::INT AS px, (peak_y // 20)::INT AS py,
           * EXCLUDE (source_id, peak_x, peak_y)
    FROM ({measures("FROM found", "source_id")})
    JOIN (SELECT source_id, snr AS peak_snr, psf_flux, psf_flux_err FROM found
          QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY snr DESC, number) = 1)
        USING (source_id)
"""

SOURCE_LIGHT_CURVES = f"""
    SELECT source_id, visit, epoch_us(min(observed_at)) AS observed_us, count(*)::INT AS n_pixels,
           sum(s * p.v) AS flux, sqrt(sum(s * s * p.variance)) AS flux_err, sum(f.v) AS coadd_flux
    FROM (FROM ({WARP_PIXELS}) WHERE {IS_CLEAN_PIXEL} AND {IS_INNER_PIXEL}) p
    JOIN ({CONTRIBUTING_WARPS}) USING (visit, px, py)
    JOIN ({sky_footprints_sql(WEIGHTED_COADD)}) f ON f.x = 20 * px + p.x - 1 AND f.y = 20 * py + p.y - 1
    GROUP BY ALL
"""

SOURCE_COUNTS = f"""
    SELECT px, py, count(source_id) AS n_sources
    FROM (SELECT px, py FROM warp_pixels UNION SELECT px, py FROM warp_headers)
    LEFT JOIN ({MEASURE_SOURCES}) USING (px, py)
    GROUP BY ALL
"""
