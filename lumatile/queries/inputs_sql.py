"""DuckDB SQL for the inputs shared across queries."""

IS_GOOD_PIXEL = "isfinite(v) AND isfinite(variance) AND variance > 0 AND mask & 17 = 0"
IS_CLEAN_PIXEL = f"{IS_GOOD_PIXEL} AND mask & 2 = 0"
IS_INNER_PIXEL = """px BETWEEN 0 AND 4899 AND py BETWEEN 0 AND 4899
           AND x BETWEEN 1 AND 20 AND y BETWEEN 1 AND 20"""


def number(text: str) -> str:
    """Build a SQL expression that parses `text` as a finite decimal number, or null if invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"TRY_CAST({text} AS DOUBLE)"
    return f"if(regexp_full_match({text}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def offsets(radius: int, *names: str) -> str:
    """Build a FROM-clause fragment that cross joins one range of stencil offsets per axis."""
    return ", ".join(
        f"range({-radius}, {radius + 1}) AS {name}s({name})" for name in names
    )


VOLUMES_WITH_STATUS = """
    WITH tested AS (
        SELECT *, CASE
            WHEN upload_id < max(upload_id) OVER (PARTITION BY subject_id, vol) THEN 'superseded'
            WHEN vol < 0 OR least(nx, ny, nz) < 2 OR voxels IS NULL
                 OR len(voxels) != nx::HUGEINT * ny * nz THEN 'bad_size'
            WHEN len(list_filter(voxels, lambda v: isfinite(v))) < len(voxels) THEN 'not_finite'
        END AS fault
        FROM (SELECT DISTINCT ON (upload_id) * FROM dwi_volumes)
    ),
    shapes AS (
        SELECT subject_id, arg_min([nx, ny, nz], vol) AS shape
        FROM tested WHERE fault IS NULL GROUP BY subject_id
    )
    SELECT *, coalesce(fault, if([nx, ny, nz] = shape, 'kept', 'odd_shape')) AS status
    FROM tested LEFT JOIN shapes USING (subject_id)
"""

VALID_VOLUMES = f"""
    SELECT subject_id, vol, nx, ny, nz, voxels::DOUBLE[] AS voxels,
           row_number() OVER (PARTITION BY subject_id ORDER BY vol) - 1 AS place,
           count(*) OVER (PARTITION BY subject_id) AS n_vols
    FROM ({VOLUMES_WITH_STATUS}) WHERE status = 'kept'
"""

VOXELS = f"""
    SELECT *, (i // (ny * nz))::INT AS x, (i // nz % ny)::INT AS y, (i % nz)::INT AS z
    FROM (SELECT * EXCLUDE (voxels), unnest(voxels) AS v, unnest(range(len(voxels))) AS i
          FROM ({VALID_VOLUMES}))
"""

GRADIENTS = rf"""
    WITH files AS (
        SELECT DISTINCT subject_id, file_name, list_transform(
            regexp_extract_all(body, '[^ \t\n\r\f\v]+'), lambda token: {number("token")}) AS numbers
        FROM gradient_files
    ),
    valid AS (
        SELECT b.subject_id, b.numbers AS bvals, g.numbers AS bvecs, len(b.numbers) AS n,
               unnest(range(len(b.numbers))) AS vol
        FROM files b JOIN files g USING (subject_id)
        WHERE b.file_name = 'bvals' AND g.file_name = 'bvecs'
          AND len(g.numbers) = 3 * len(b.numbers)
          AND list_count(b.numbers || g.numbers) = 4 * len(b.numbers)
    )
    SELECT subject_id, vol::INT AS vol, bvals[vol + 1] AS bval, bvecs[vol + 1] AS gx,
           bvecs[n + vol + 1] AS gy, bvecs[2 * n + vol + 1] AS gz, bval <= 10 AS is_b0
    FROM valid
"""

MEAN_IMAGES = f"""
    SELECT subject_id, nx, ny, nz, x, y, z, count(*)::INT AS n_b0, avg(v) AS v
    FROM ({VOXELS}) JOIN ({GRADIENTS}) USING (subject_id, vol)
    WHERE is_b0 GROUP BY ALL
"""

EXPOSURES_WITH_STATUS = """
    SELECT *, CASE
        WHEN upload_id < max(upload_id) OVER (PARTITION BY visit, ccd) THEN 'superseded'
        WHEN (least(width, height) >= 1 AND len(image) = width::BIGINT * height
              AND len(variance) = len(image) AND len(mask) = len(image)) IS NOT TRUE
            THEN 'bad_planes'
        WHEN (isfinite(wcs.crval1) AND isfinite(wcs.crval2) AND isfinite(wcs.crpix1)
              AND isfinite(wcs.crpix2) AND isfinite(wcs.cd1_1) AND isfinite(wcs.cd1_2)
              AND isfinite(wcs.cd2_1) AND isfinite(wcs.cd2_2)
              AND wcs.cd1_1 * wcs.cd2_2 != wcs.cd1_2 * wcs.cd2_1) IS NOT TRUE THEN 'bad_wcs'
        WHEN (isfinite(flux_mag0) AND flux_mag0 > 0) IS NOT TRUE THEN 'bad_zero_point'
        ELSE 'kept'
    END AS status
    FROM (SELECT DISTINCT ON (upload_id) * FROM ccd_exposures)
"""

VALID_EXPOSURES = f"SELECT * FROM ({EXPOSURES_WITH_STATUS}) WHERE status = 'kept'"

EXPOSURE_PIXELS = f"""
    SELECT * EXCLUDE (i), (i % width)::INT AS x, (i // width)::INT AS y
    FROM (SELECT visit, ccd, width, height, seeing, unnest(image)::DOUBLE AS v,
                 unnest(variance)::DOUBLE AS variance, unnest(mask) AS mask,
                 unnest(range(len(image))) AS i
          FROM ({VALID_EXPOSURES}))
"""

WARP_PIXELS = (
    "SELECT * REPLACE (v::DOUBLE AS v, variance::DOUBLE AS variance) FROM warp_pixels"
)
WARP_HEADERS = "SELECT DISTINCT ON (visit, px, py) * FROM warp_headers"

STITCHED_PIXELS = f"""
    SELECT visit, 20 * px + x - 1 AS grid_x, 20 * py + y - 1 AS grid_y, v
    FROM ({WARP_PIXELS}) WHERE {IS_INNER_PIXEL} AND isfinite(v)
"""
