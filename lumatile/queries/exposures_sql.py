"""DuckDB SQL for the queries in `exposures`.

Projections use the standard spherical formulas in right ascension and declination, so they are
independent of the library's rotation-based implementation.
"""

from lumatile.queries.inputs_sql import (
    IS_CLEAN_PIXEL,
    EXPOSURE_PIXELS,
    IS_GOOD_PIXEL,
    IS_INNER_PIXEL,
    EXPOSURES_WITH_STATUS,
    VALID_EXPOSURES,
    offsets,
)
from lumatile.queries.stacking_sql import (
    deblend_sql,
    coadd,
    footprints_sql,
    measures,
    sky_footprints_sql,
    sky_sources_sql,
    visit_weights_sql,
)

GRID_TANGENT_POINT = "radians(154.10660740464786e0)", "radians(-4.9325280994132905e0)"
SENSOR_TANGENT_POINT = "radians(crval1)", "radians(crval2)"
GRID_PIXEL_SCALE = "radians(0.333e0 / 3600)"


def plane_to_sky(
    points: str, tangent_point: tuple[str, str], angular_distance: str
) -> str:
    """Build SQL that converts plane coordinates xi and eta to ra and decl, all in radians."""
    ra0, dec0 = tangent_point
    return f"""
        SELECT * EXCLUDE (xi, eta, rho, c, bearing),
               {ra0} + atan2(sin(c) * sin(bearing),
                             cos({dec0}) * cos(c) - sin({dec0}) * sin(c) * cos(bearing)) AS ra,
               asin(cos(c) * sin({dec0}) + sin(c) * cos(bearing) * cos({dec0})) AS decl
        FROM (SELECT *, sqrt(xi * xi + eta * eta) AS rho, {angular_distance} AS c, atan2(xi, eta) AS bearing
              FROM ({points}))
    """


def sky_to_plane(points: str, tangent_point: tuple[str, str], scale: str) -> str:
    ra0, dec0 = tangent_point
    return f"""
        SELECT *, sin({dec0}) * sin(decl) + cos({dec0}) * cos(decl) * cos(ra - {ra0}) AS cosine,
               {scale} * cos(decl) * sin(ra - {ra0}) AS xi,
               {scale} * (cos({dec0}) * sin(decl) - sin({dec0}) * cos(decl) * cos(ra - {ra0}))
                   AS eta
        FROM ({points})
    """


def grid_to_sky(points: str) -> str:
    plane_coords = f"""SELECT *, (49000 - grid_x) * {GRID_PIXEL_SCALE} AS xi,
                       (grid_y - 49000) * {GRID_PIXEL_SCALE} AS eta
                FROM ({points})"""
    return plane_to_sky(plane_coords, GRID_TANGENT_POINT, "2 * atan(rho / 2)")


def sensor_to_grid(points: str) -> str:
    plane_coords = f"""SELECT *, radians(cd1_1 * (x + 1 - crpix1) + cd1_2 * (y + 1 - crpix2)) AS xi,
                       radians(cd2_1 * (x + 1 - crpix1) + cd2_2 * (y + 1 - crpix2)) AS eta
                FROM ({points})"""
    sky_coords = plane_to_sky(plane_coords, SENSOR_TANGENT_POINT, "atan(rho)")
    return f"""SELECT *, 49000 - xi / {GRID_PIXEL_SCALE} AS grid_x, 49000 + eta / {GRID_PIXEL_SCALE} AS grid_y
               FROM ({sky_to_plane(sky_coords, GRID_TANGENT_POINT, "2 / (1 + cosine)")})"""


SENSORS = f"SELECT visit, ccd, pointing, width, height, flux_mag0, wcs.* FROM ({VALID_EXPOSURES})"

CLEAN_PIXEL_TABLE = f"""
    SELECT visit, ccd, x, y, v, variance, mask, v / sqrt(variance) AS snr
    FROM ({EXPOSURE_PIXELS}) WHERE {IS_CLEAN_PIXEL}
"""

IMAGE_SUMMARY = f"""
    SELECT visit, ccd, count(*) AS n_pixels, count(*) FILTER ({IS_GOOD_PIXEL}) AS n_good,
           count(f) AS n_finite, avg(f) AS mean_v, min(f) AS min_v, max(f) AS max_v, sum(f) AS sum_v
    FROM (SELECT *, if(isfinite(v), v, NULL) AS f FROM ({EXPOSURE_PIXELS})) GROUP BY ALL
"""

SUBTRACTED_PIXELS = f"""
    WITH raw AS MATERIALIZED (SELECT *, if({IS_CLEAN_PIXEL}, v, NULL) AS clean FROM ({EXPOSURE_PIXELS})),
    overall AS (
        SELECT visit, ccd, median(clean) AS fallback FROM raw GROUP BY ALL HAVING count(clean) > 0
    ),
    levels AS (
        SELECT visit, ccd, x // 16 AS i, y // 16 AS j,
               coalesce(median(clean), max(fallback)) AS level
        FROM raw JOIN overall USING (visit, ccd) GROUP BY ALL
    ),
    taps AS (
        SELECT visit, ccd, x, y, least(greatest((x - 7.5e0) / 16, 0), (width - 1) // 16) AS u,
               least(greatest((y - 7.5e0) / 16, 0), (height - 1) // 16) AS w,
               floor(u)::INT + di AS i, floor(w)::INT + dj AS j
        FROM raw, range(2) AS dis(di), range(2) AS djs(dj)
    )
    SELECT * EXCLUDE (clean) REPLACE (if(isfinite(v), v - background, NULL) AS v)
    FROM raw JOIN (
        SELECT visit, ccd, x, y, sum(level * (1 - abs(u - i)) * (1 - abs(w - j))) AS background
        FROM taps JOIN levels USING (visit, ccd, i, j) GROUP BY ALL
    ) USING (visit, ccd, x, y)
"""

SUBTRACT_BACKGROUND = (
    f"SELECT visit, ccd, x, y, background, v FROM ({SUBTRACTED_PIXELS})"
)

EXPOSURE_FOOTPRINTS = footprints_sql(
    f"FROM ({SUBTRACTED_PIXELS}) WHERE {IS_CLEAN_PIXEL}", "visit, ccd, width"
)

EXPOSURE_SOURCES = f"""
    SELECT * EXCLUDE (peak_x, peak_y)
    FROM ({measures(EXPOSURE_FOOTPRINTS, "visit, ccd, source_id")})
"""

CALIBRATE_EXPOSURES = f"""
    SELECT visit, ccd,
           CASE WHEN e.status != 'kept' THEN e.status
                WHEN sky_level IS NULL THEN 'no_clean_pixels' ELSE 'ok' END AS status,
           sky_level, if(sky_level IS NULL, NULL, coalesce(n, 0))::INT AS n_sources, psf_sigma
    FROM ({EXPOSURES_WITH_STATUS}) e
    LEFT JOIN (SELECT visit, ccd, avg(background) AS sky_level
               FROM ({SUBTRACTED_PIXELS}) GROUP BY ALL) USING (visit, ccd)
    LEFT JOIN (SELECT visit, ccd, count(*) AS n,
                      median(sqrt((mxx + myy) / 2)) FILTER (flux > 20 * flux_err) AS psf_sigma
               FROM ({EXPOSURE_SOURCES}) GROUP BY ALL) USING (visit, ccd)
    WHERE e.status != 'superseded'
"""

EXPOSURE_CHILDREN = deblend_sql(EXPOSURE_FOOTPRINTS, "visit, ccd")

CALIBRATION_CATALOG = f"""
    SELECT * EXCLUDE (peak_x, peak_y),
           median(sqrt((mxx + myy) / 2)) FILTER (flux > 20 * flux_err)
               OVER (PARTITION BY visit, ccd) AS psf_sigma
    FROM ({measures(EXPOSURE_CHILDREN, "visit, ccd, child_id, source_id, n_children")})
"""


def psf_matched_sql(pixels: str, variance_expr: str = "sum(k * k * t.variance)") -> str:
    return f"""
        WITH good AS (FROM ({pixels}) WHERE {IS_GOOD_PIXEL} AND isfinite(seeing) AND seeing > 0),
        taps AS (
            SELECT visit, ccd, (g.x + dx)::INT AS x, (g.y + dy)::INT AS y, v, variance,
                   if(seeing >= 1.5, (dx = 0 AND dy = 0)::INT,
                      exp(-(dx * dx + dy * dy) / (2 * (2.25 - seeing ^ 2)))) AS k,
                   sum(k) OVER (PARTITION BY visit, ccd, g.x, g.y) AS whole
            FROM good g, {offsets(4, "dx", "dy")}
        )
        SELECT visit, ccd, x, y, sum(k * t.v) / sum(k) AS v,
               {variance_expr} / sum(k) ^ 2 AS variance, mask
        FROM taps t JOIN good USING (visit, ccd, x, y) GROUP BY ALL
    """


MATCH_PSF = f"SELECT * EXCLUDE (mask) FROM ({psf_matched_sql(EXPOSURE_PIXELS)})"

PIXELS_WITH_WCS = f"""
    FROM (SELECT visit, ccd, x, y FROM ({EXPOSURE_PIXELS})) JOIN ({SENSORS}) USING (visit, ccd)
"""

PIXEL_TO_SKY = f"""
    SELECT visit, ccd, x, y, (degrees(ra) % 360 + 360) % 360 AS ra_deg, degrees(decl) AS dec_deg,
           if(on_grid, floor(grid_x / 20), NULL)::INT AS px,
           if(on_grid, floor(grid_y / 20), NULL)::INT AS py
    FROM (SELECT *, least(grid_x, grid_y) >= 0 AND greatest(grid_x, grid_y) < 98000 AS on_grid
          FROM ({sensor_to_grid(PIXELS_WITH_WCS)}))
"""

SENSOR_CENTRES = (
    f"SELECT *, (width - 1) / 2 AS x, (height - 1) / 2 AS y FROM ({SENSORS})"
)

PATCH_CENTRES = """
    SELECT (i // 49)::INT AS px, (i % 49)::INT AS py,
           2000 * px + 999.5e0 AS grid_x, 2000 * py + 999.5e0 AS grid_y
    FROM range(49 * 49) AS patches(i)
"""

SKY_PATCH_TABLE = f"""
    SELECT px::INT AS px, py::INT AS py, (100 * px + py)::INT AS patch_id,
           (2000 * px)::INT AS inner_x0, (2000 * py)::INT AS inner_y0,
           greatest(inner_x0 - 100, 0) AS outer_x0, least(inner_x0 + 2099, 97999) AS outer_x1,
           greatest(inner_y0 - 100, 0) AS outer_y0, least(inner_y0 + 2099, 97999) AS outer_y1,
           degrees(ra) AS ra_deg, degrees(decl) AS dec_deg, coalesce(n, 0) AS n_exposures
    FROM ({grid_to_sky(PATCH_CENTRES)})
    LEFT JOIN (SELECT floor(grid_x / 2000) AS px, floor(grid_y / 2000) AS py, count(*) AS n
               FROM ({sensor_to_grid(SENSOR_CENTRES)}) GROUP BY ALL) USING (px, py)
"""

SENSOR_CORNERS = f"""
    SELECT *, unnest([0, width - 1, 0, width - 1]) AS x, unnest([0, 0, height - 1, height - 1]) AS y
    FROM ({SENSORS})
"""

ASSIGN_PATCHES = f"""
    SELECT visit, ccd, px::INT AS px, py::INT AS py
    FROM (SELECT visit, ccd, floor(min(grid_x) / 20) AS x0, floor(max(grid_x) / 20) AS x1,
                 floor(min(grid_y) / 20) AS y0, floor(max(grid_y) / 20) AS y1
          FROM ({sensor_to_grid(SENSOR_CORNERS)}) GROUP BY ALL)
    JOIN range(4900) AS pxs(px) ON px BETWEEN x0 AND x1
    JOIN range(4900) AS pys(py) ON py BETWEEN y0 AND y1
"""

REUSE_PATCH_LIST = f"""
    WITH assigned AS MATERIALIZED ({ASSIGN_PATCHES}),
    pointed AS (
        SELECT visit, ccd, pointing, min(visit) OVER (PARTITION BY pointing) AS first_visit
        FROM ({SENSORS}) WHERE pointing IS NOT NULL
    ),
    saved AS (
        SELECT pointing, ccd, px, py
        FROM pointed JOIN assigned USING (visit, ccd) WHERE visit = first_visit
    )
    SELECT visit, ccd, px, py, first_visit, own IS NOT NULL AS own_patch
    FROM pointed JOIN saved USING (pointing, ccd)
    LEFT JOIN (SELECT *, true AS own FROM assigned) USING (visit, ccd, px, py)
"""


def warp_sql(
    pixels: str, radius: int = 1, kernel: str = "1 - abs(#)", area: bool = False
) -> str:
    """Build SQL that resamples exposure pixels with `kernel`, where `#` is the distance placeholder."""
    area_normalizer = "sum(w * w) * greatest(max(abs(det)) / (0.333e0 / 3600) ^ 2, 1)"
    target_pixels = f"""
        SELECT *, 20 * px + tx - 1 AS grid_x, 20 * py + ty - 1 AS grid_y
        FROM ({ASSIGN_PATCHES}) JOIN ({SENSORS}) USING (visit, ccd),
             range(22) AS txs(tx), range(22) AS tys(ty)
    """
    return f"""
        WITH positions AS (
            SELECT visit, ccd, px, py, tx, ty, cd1_1 * cd2_2 - cd1_2 * cd2_1 AS det,
                   degrees(cd2_2 * xi - cd1_2 * eta) / det + crpix1 - 1 AS sx,
                   degrees(cd1_1 * eta - cd2_1 * xi) / det + crpix2 - 1 AS sy
            FROM ({sky_to_plane(grid_to_sky(target_pixels), SENSOR_TANGENT_POINT, "1 / cosine")})
            WHERE sx BETWEEN -1 AND width AND sy BETWEEN -1 AND height
        ),
        taps AS (
            SELECT *, floor(sx)::INT + dx AS x, floor(sy)::INT + dy AS y,
                   ({kernel.replace("#", "(sx - x)")}) * ({kernel.replace("#", "(sy - y)")}) AS w
            FROM positions, {offsets(radius, "dx", "dy")}
            WHERE abs(sx - x) < {radius} AND abs(sy - y) < {radius}
        )
        SELECT visit, ccd, px, py, tx::INT AS x, ty::INT AS y, sum(w * g.v) / sum(w) AS v,
               sum(w * w * variance) / {area_normalizer if area else "sum(w) ^ 2"} AS variance,
               bit_or(mask) AS mask
        FROM taps LEFT JOIN (FROM ({pixels}) WHERE {IS_GOOD_PIXEL}) g USING (visit, ccd, x, y)
        GROUP BY ALL HAVING count(g.v) = count(*)
    """


def mosaics(warps: str) -> str:
    return f"""
        SELECT visit, px, py, x, y, ccd, v * (common / own) AS v,
               variance * (common / own) ^ 2 AS variance, mask, common AS flux_mag0
        FROM (SELECT *, flux_mag0 AS own,
                     arg_min(flux_mag0, ccd) OVER (PARTITION BY visit, px, py) AS common
              FROM ({warps}) JOIN ({SENSORS}) USING (visit, ccd))
        QUALIFY ccd = max(ccd) OVER (PARTITION BY visit, px, py, x, y)
    """


WARP_EXPOSURES = warp_sql(EXPOSURE_PIXELS)

LANCZOS_KERNEL = "if(# = 0, 1, 3 * sin(pi() * #) * sin(pi() * # / 3) / (pi() * #) ^ 2)"

WARP_LANCZOS = warp_sql(EXPOSURE_PIXELS, 3, LANCZOS_KERNEL)

MOSAIC_VISITS = mosaics(WARP_EXPOSURES)

COADD_PROVENANCE = f"""
    WITH warps AS MATERIALIZED ({WARP_EXPOSURES}),
    overlaid AS MATERIALIZED ({mosaics("FROM warps")})
    SELECT visit, ccd, px, py, coalesce(offered, 0)::INT AS n_good,
           coalesce(supplied, 0)::INT AS n_won,
           (count(*) OVER (PARTITION BY visit, px, py))::INT AS n_ccds, weight
    FROM ({ASSIGN_PATCHES})
    LEFT JOIN (SELECT visit, ccd, px, py, count(*) AS offered FROM warps GROUP BY ALL)
        USING (visit, ccd, px, py)
    LEFT JOIN (SELECT visit, ccd, px, py, count(*) AS supplied FROM overlaid GROUP BY ALL)
        USING (visit, ccd, px, py)
    LEFT JOIN ({visit_weights_sql("FROM overlaid")}) USING (visit, px, py)
"""

MOSAIC_COADD = coadd(
    "FROM overlaid", "SELECT DISTINCT visit, px, py, flux_mag0 FROM overlaid"
)

SKY_SURVEY_FROM_TABLES = f"""
    WITH overlaid AS MATERIALIZED ({mosaics(warp_sql(SUBTRACTED_PIXELS))})
    SELECT * EXCLUDE (mxx, myy, mxy) FROM ({sky_sources_sql(MOSAIC_COADD)})
"""

SENSOR_COADD_PSF = f"""
    WITH overlaid AS MATERIALIZED ({mosaics(warp_sql(SUBTRACTED_PIXELS))}),
    places AS MATERIALIZED (
        SELECT source_id, peak_x // 20 AS px, peak_y // 20 AS py,
               peak_x % 20 + 1 AS x, peak_y % 20 + 1 AS y
        FROM ({measures(sky_footprints_sql(MOSAIC_COADD), "source_id")})
    ),
    inputs AS MATERIALIZED (
        SELECT source_id, visit, weight,
               psf_sigma * sqrt(abs(cd1_1 * cd2_2 - cd1_2 * cd2_1)) * 3600 / 0.333 AS blur
        FROM places JOIN (FROM overlaid WHERE {IS_CLEAN_PIXEL}) USING (px, py, x, y)
        JOIN ({visit_weights_sql("FROM overlaid")}) USING (visit, px, py)
        JOIN ({CALIBRATE_EXPOSURES}) USING (visit, ccd)
        JOIN ({SENSORS}) USING (visit, ccd)
        WHERE psf_sigma > 0
    ),
    kernels AS (
        SELECT source_id, dx, dy, count(*) AS n, sum(weight * g / total) / sum(weight) AS k
        FROM (SELECT *, exp(-(dx * dx + dy * dy) / (2 * blur ^ 2)) AS g,
                     sum(g) OVER (PARTITION BY source_id, visit) AS total
              FROM inputs, {offsets(4, "dx", "dy")})
        GROUP BY ALL
    )
    SELECT source_id, coalesce(max(n), 0) AS n_inputs, sqrt(sum(k * dx * dx)) AS blur_sigma,
           1 / sum(k * k) AS blur_area
    FROM places LEFT JOIN kernels USING (source_id) GROUP BY ALL
"""

STAR_WIDTHS = f"""
    SELECT visit, ccd, median(sigma) FILTER (area > 2 * pi() * sigma ^ 2) AS star_sigma
    FROM (SELECT *, list_reduce(range(40)::DOUBLE[], lambda s, i: seen / sqrt(greatest(0.1,
                     1 - area / (2 * pi() * s * s) / (exp(area / (2 * pi() * s * s)) - 1))), seen)
                 AS sigma
          FROM (SELECT *, sqrt((mxx + myy) / 2) AS seen FROM ({EXPOSURE_SOURCES}))
          WHERE flux > 10 * flux_err AND seen >= 0.6
            AND sqrt((mxx - myy) ^ 2 + 4 * mxy ^ 2) <= 0.3 * (mxx + myy))
    GROUP BY ALL
"""

PIXELS_WITH_SEEING = f"""
    SELECT * REPLACE (if(isfinite(seeing) AND seeing > 0, seeing, coalesce(star_sigma, 1.5))
                      AS seeing)
    FROM ({SUBTRACTED_PIXELS}) LEFT JOIN ({STAR_WIDTHS}) USING (visit, ccd)
"""

PSF_MATCHED_PIXELS = psf_matched_sql(PIXELS_WITH_SEEING, "sum(k * whole * t.variance)")

PSF_MATCHED_SOURCES = f"""
    WITH overlaid AS MATERIALIZED ({mosaics(warp_sql(PSF_MATCHED_PIXELS, 3, LANCZOS_KERNEL, area=True))})
    FROM ({sky_sources_sql(MOSAIC_COADD)})
"""

# Assign a unique visit number to each (visit, band) pair so bands are mosaicked separately.
BAND_COADDS = f"""
    WITH ccd_exposures AS MATERIALIZED (
        SELECT * REPLACE (dense_rank() OVER (ORDER BY visit, band) AS visit)
        FROM (SELECT * REPLACE (translate(trim(band, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                          'abcdefghijklmnopqrstuvwxyz') AS band)
              FROM rich_exposures QUALIFY upload_id = max(upload_id) OVER (PARTITION BY visit, ccd))
        WHERE band != ''
    ),
    overlaid AS MATERIALIZED ({mosaics(warp_sql(SUBTRACTED_PIXELS))})
    SELECT band, px, py, x, y, count(used) AS n_visits, sum(used * s * v) / sum(used) AS v,
           sum((used * s) ^ 2 * variance) / sum(used) ^ 2 AS variance,
           bit_or(mask) FILTER (used IS NOT NULL)
           | if(sum(saturated) > 0.1 * (sum(saturated) + sum(used)), 2, 0) AS mask
    FROM (SELECT *, 6e10 / flux_mag0 AS s, if({IS_CLEAN_PIXEL}, weight, NULL) AS used,
                 if(mask & 2 != 0, weight, NULL) AS saturated
          FROM overlaid JOIN ({visit_weights_sql("FROM overlaid")}) USING (visit, px, py)
          JOIN (SELECT DISTINCT visit, band FROM ccd_exposures) USING (visit))
    GROUP BY band, px, py, x, y HAVING count(used) > 0
"""

MAX_BAND_SNR = "SELECT width, x, y, max(snr) AS snr FROM filtered GROUP BY ALL"

MULTIBAND_SOURCE_CATALOG = f"""
    WITH placed AS MATERIALIZED (
        SELECT band, 98000 AS width, 20 * px + c.x - 1 AS x, 20 * py + c.y - 1 AS y, v, variance
        FROM (FROM ({BAND_COADDS}) WHERE {IS_INNER_PIXEL}) c
    ),
    filtered AS MATERIALIZED (
        FROM placed JOIN (
            SELECT band, p.x + dx AS x, p.y + dy AS y,
                   sum(exp(-(dx * dx + dy * dy) / 2) * v)
                   / sqrt(sum(exp(-(dx * dx + dy * dy)) * variance)) AS snr
            FROM placed p, {offsets(2, "dx", "dy")} GROUP BY ALL
        ) USING (band, x, y)
    ),
    apertures AS (
        SELECT x, y, source_id, (count(*) OVER (PARTITION BY source_id))::INT AS area
        FROM ({footprints_sql("SELECT DISTINCT ON (x, y) * FROM placed", "width", MAX_BAND_SNR)})
    )
    SELECT source_id, band, area, count(*)::INT AS n_pixels, sum(v) AS flux,
           sqrt(sum(variance)) AS flux_err, bool_or(snr > 5) AS detected,
           max(mx) AS cx, max(my) AS cy
    FROM (SELECT *, greatest(v, 0) AS w,
                 sum(w * x) OVER source / nullif(sum(w) OVER source, 0) AS mx,
                 sum(w * y) OVER source / nullif(sum(w) OVER source, 0) AS my
          FROM apertures JOIN filtered USING (x, y) WINDOW source AS (PARTITION BY source_id))
    GROUP BY ALL
"""
