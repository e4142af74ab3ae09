"""DuckDB SQL for the queries in `formats` that need no binary decoding."""

from lumatile.queries.inputs_sql import EXPOSURE_PIXELS, VOXELS, number

CSV_FIELDS = "list_transform(string_split(line, ','), lambda f: trim(f, ' ' || chr(9) || chr(13)))"
NON_FINITE_PATTERN = "[+-]?([nN][aA][nN]|[iI][nN][fF])"


def index(text: str) -> str:
    """Build a SQL expression that parses `text` as a non-negative integer, or null if invalid."""
    return f"if(regexp_full_match({text}, '[0-9]{{1,18}}'), TRY_CAST({text} AS BIGINT), NULL)"


FITS_EXPORT = f"""
    SELECT visit, ccd, printf('sky/%07d/instcal%07d.%d.fits', visit, visit, ccd) AS file_path,
           width, height, count(*) FILTER (isfinite(v) IS NOT TRUE) AS n_nan,
           sum((y * width + x + 1) * if(isfinite(v), v, 0)) AS image_checksum,
           sum((y * width + x + 1) * if(isfinite(variance), variance, 0)) AS variance_checksum,
           sum((y * width + x + 1)::DOUBLE * (coalesce(mask, 16) & 65535)) AS mask_checksum
    FROM ({EXPOSURE_PIXELS}) GROUP BY ALL
"""

NIFTI_EXPORT = f"""
    SELECT subject_id, printf('dmri/%d/data.nii.gz', subject_id) AS file_path, nx, ny, nz,
           n_vols::INT AS n_vols, sum((((place * nz + z) * ny + y) * nx + x + 1) * v) AS checksum
    FROM ({VOXELS}) GROUP BY ALL
"""

CCD_CSV_LOAD = f"""
    WITH parsed AS (
        SELECT file_id, line_no, {index("f[1]")} AS visit, {index("f[2]")} AS ccd,
               {index("f[3]")} AS x, {index("f[4]")} AS y, {number("f[5]")} AS measured,
               measured IS NULL AND NOT regexp_full_match(f[5], '{NON_FINITE_PATTERN}') AS defaulted
        FROM (SELECT *, {CSV_FIELDS} AS f FROM ccd_lines) WHERE len(f) = 5
    )
    SELECT visit, ccd::INT AS ccd, x::INT AS x, y::INT AS y, if(defaulted, 0, measured) AS flux,
           defaulted
    FROM parsed
    WHERE visit IS NOT NULL AND ccd BETWEEN 1 AND 60 AND x <= 2045 AND y <= 4093
    QUALIFY row_number() OVER (PARTITION BY visit, ccd, x, y
                               ORDER BY file_id DESC, line_no DESC) = 1
"""

CCD_CSV_EXPORT = f"""
    SELECT visit, ccd, x, y,
           concat_ws(',', visit, ccd, x, y, if(isfinite(v), printf('%.3f', v), 'nan')) AS line
    FROM ({EXPOSURE_PIXELS})
"""

SERIES_CSV_LOAD = f"""
    SELECT subject_id, line_no AS voxel, vol::INT AS vol, {number("field")} AS v
    FROM (SELECT subject_id, line_no, unnest(f) AS field, unnest(range(288)) AS vol
          FROM (SELECT DISTINCT subject_id, line_no, {CSV_FIELDS} AS f FROM series_lines)
          WHERE len(f) = 288)
"""

SERIES_CSV_EXPORT = f"""
    SELECT subject_id, i AS voxel, string_agg(printf('%.4e', v), ',' ORDER BY vol) AS line
    FROM ({VOXELS}) GROUP BY ALL
"""
