"""The raw input tables, each a Parquet file or folder named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from lumatile.model import WCS_FIELDS
from lumatile.operators.image_set import COPY_ID_COLUMN
from lumatile.session import tune_session

WCS_TYPE = f"struct<{', '.join(f'{name} double' for name in WCS_FIELDS)}>"
STORED_FILES_SCHEMA = "file_path string, file_bytes binary, modified_at timestamp_ntz"
DUMP_LINES_SCHEMA = "file_id bigint, line_no bigint, line string"
EXPOSURES_SCHEMA = f"""upload_id bigint, visit bigint, ccd int, pointing string, band string,
    width int, height int, wcs {WCS_TYPE}, flux_mag0 double, seeing double,
    image array<float>, variance array<float>, mask array<int>,
    observed_at timestamp_ntz, uploaded_at timestamp_ntz"""

SCHEMAS = {
    "dwi_volumes": """upload_id bigint, subject_id bigint, vol int, nx int, ny int, nz int,
        voxels array<float>, acquired_at timestamp_ntz, uploaded_at timestamp_ntz""",
    "gradient_files": "subject_id bigint, file_name string, body string, modified_at timestamp_ntz",
    "tissue_labels": "subject_id bigint, x int, y int, z int, rater string, tissue string",
    "scan_files": STORED_FILES_SCHEMA,
    "series_lines": "subject_id bigint, line_no bigint, line string",
    "ccd_exposures": EXPOSURES_SCHEMA,
    "rich_exposures": EXPOSURES_SCHEMA,
    "fits_files": STORED_FILES_SCHEMA,
    "warp_pixels": "visit bigint, px int, py int, x int, y int, v float, variance float, mask int",
    "warp_headers": """visit bigint, px int, py int, flux_mag0 double, seeing double,
        observed_at timestamp_ntz, written_at timestamp_ntz""",
    "stack_lines": DUMP_LINES_SCHEMA,
    "ccd_lines": DUMP_LINES_SCHEMA,
    "plane_dumps": """dump_id bigint, visit bigint, ccd int, plane string, width int, height int,
        codec string, payload binary""",
}

# Tables with wide rows that may contain duplicates.
UPLOAD_TABLES = ("dwi_volumes", "ccd_exposures", "rich_exposures")


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table. Upload tables also get a `copy_id` hashed from the file path and row index."""
    df = (
        tune_session(spark).read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    )
    if name not in UPLOAD_TABLES:
        return df
    return df.selectExpr(
        "*", f"xxhash64(_metadata.file_path, _metadata.row_index) AS {COPY_ID_COLUMN}"
    )
