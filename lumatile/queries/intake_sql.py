"""DuckDB SQL for the queries in `intake`."""

from lumatile.queries.inputs_sql import (
    GRADIENTS,
    EXPOSURES_WITH_STATUS,
    VOLUMES_WITH_STATUS,
    VALID_EXPOSURES,
)

VOLUME_INGEST = (
    f"SELECT upload_id, subject_id, vol, status FROM ({VOLUMES_WITH_STATUS})"
)

EXPOSURE_INGEST = f"SELECT upload_id, visit, ccd, status FROM ({EXPOSURES_WITH_STATUS})"

GRADIENT_TABLE = GRADIENTS

FILE_INVENTORY = """
    WITH scans AS (
        SELECT *, string_split(file_path, '/') AS parts,
               if(len(parts) = 3 AND parts[1] = 'dmri' AND parts[3] != ''
                  AND regexp_full_match(parts[2], '0|[1-9][0-9]{0,17}'),
                  TRY_CAST(parts[2] AS BIGINT), NULL) AS subject_id
        FROM scan_files
    ),
    exposures AS (
        SELECT *, TRY_CAST(split_part(file_path, '/', 2) AS BIGINT) AS v,
               TRY_CAST(split_part(file_path, '.', 2) AS INT) AS c,
               v BETWEEN 0 AND 999999999999999999 AND c BETWEEN 1 AND 60
               AND file_path = printf('sky/%07d/instcal%07d.%d.fits', v, v, c) AS named
        FROM fits_files
    )
    SELECT 'dmri' AS archive, file_path,
           CASE WHEN subject_id IS NULL THEN 'other'
                WHEN parts[3] = 'data.nii.gz' THEN 'scan'
                WHEN parts[3] IN ('bvals', 'bvecs') THEN parts[3] ELSE 'other' END AS kind,
           subject_id, NULL::BIGINT AS visit, NULL::INT AS ccd, octet_length(file_bytes) AS n_bytes
    FROM scans
    UNION ALL
    SELECT 'sky', file_path, if(named, 'exposure', 'other'), NULL, if(named, v, NULL),
           if(named, c, NULL), octet_length(file_bytes)
    FROM exposures
"""

FIRST_VISITS = f"""
    SELECT visit, ccd, upload_id, (dense_rank() OVER (ORDER BY visit))::INT AS visit_no
    FROM ({VALID_EXPOSURES})
    WHERE ccd BETWEEN 1 AND 60 AND trim(band, ' ') IN ('g', 'G')
    QUALIFY visit_no <= 8
"""
