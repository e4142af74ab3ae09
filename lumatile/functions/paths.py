"""Path conventions of the two file archives: parse ids from paths and build paths from ids."""

from pyspark.sql import Column
from pyspark.sql.functions import format_string, lit, regexp_extract

from lumatile.functions import ColumnLike, column

# dmri/<subject>/<name>, where the subject id has no leading zeros.
SUBJECT_FILE_PATTERN = r"\Admri/(0|[1-9][0-9]{0,17})/([^/]+)\z"
# sky/<visit>/instcal<visit>.<ccd>.fits, with visit zero-padded to seven digits and ccd in 1-60.
EXPOSURE_FILE_PATTERN = (
    r"\Asky/([0-9]{7}|[1-9][0-9]{7,17})/instcal\1\.([1-9]|[1-5][0-9]|60)\.fits\z"
)

SCAN_FILENAME = "data.nii.gz"


def extract_subject_id(path: ColumnLike) -> Column:
    """Return the subject id of a file directly under a subject folder, otherwise null."""
    return regexp_extract(column(path), SUBJECT_FILE_PATTERN, 1).try_cast("long")


def extract_subject_filename(path: ColumnLike) -> Column:
    """Return the name of a file directly under a subject folder, otherwise an empty string."""
    return regexp_extract(column(path), SUBJECT_FILE_PATTERN, 2)


def extract_visit(path: ColumnLike) -> Column:
    """Return the visit id from an exposure path, or null if the path does not match."""
    return regexp_extract(column(path), EXPOSURE_FILE_PATTERN, 1).try_cast("long")


def extract_ccd(path: ColumnLike) -> Column:
    """Return the CCD number from an exposure path, or null if the path does not match."""
    return regexp_extract(column(path), EXPOSURE_FILE_PATTERN, 2).try_cast("int")


def subject_path(subject: ColumnLike, filename: str = SCAN_FILENAME) -> Column:
    return format_string("dmri/%d/%s", column(subject), lit(filename))


def exposure_path(visit: ColumnLike, suffix: ColumnLike) -> Column:
    """Build the path of a visit's sensor image or patch warp, as identified by `suffix`."""
    return format_string(
        "sky/%1$07d/instcal%1$07d.%2$s.fits", column(visit), column(suffix)
    )


def patch_name(px: ColumnLike = "px", py: ColumnLike = "py") -> Column:
    return format_string("%d_%d", column(px), column(py))
