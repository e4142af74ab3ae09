"""Deduplicate and validate uploaded exposures, and provide access to their pixels.

An exposure is one row containing metadata and flattened image, variance and mask planes. The latest
upload for each (visit, ccd) supersedes all others, even if it is invalid. Its status is *kept* if
its planes, WCS and zero point are all valid.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_if,
    expr,
    least,
    lit,
    nullif,
    size,
    translate,
    trim,
    when,
    xxhash64,
)

from lumatile.functions.indexing import matches_shape
from lumatile.functions.pixels import all_finite, finite_or_null, is_good, is_positive
from lumatile.model import EXPOSURE, WCS_FIELDS, YX
from lumatile.operators.arrow import GEOMETRY_COLUMNS
from lumatile.operators.image_set import (
    COPY_ID_COLUMN,
    DIGEST_COLUMN,
    build_image_set,
    latest,
    with_copy_id,
)
from lumatile.operators.tiles import as_tiles, blank, box_slices, to_cells

PLANE_COLUMNS = ["image", "variance", "mask"]
PLANE_SCHEMA = "image array<double>, variance array<double>, mask array<int>"
SIZE_COLUMNS = ["width", "height"]


def header_rejection_reason() -> Column:
    """Return the rejection reason for the `wcs` and `flux_mag0` columns, or null if both are valid."""
    wcs_values = expr(f"array({', '.join(f'wcs.{name}' for name in WCS_FIELDS)})")
    is_singular = expr("wcs.cd1_1 * wcs.cd2_2 = wcs.cd1_2 * wcs.cd2_1")
    bad_wcs = when(~all_finite(wcs_values) | is_singular, "bad_wcs")
    return bad_wcs.when(~is_positive("flux_mag0"), "bad_zero_point")


def with_defect(uploads: DataFrame) -> DataFrame:
    """Add a `defect` column if missing: the upload's row-level validation error, or null if valid."""
    if "defect" in uploads.columns:
        return uploads
    sizes_match = expr("size(variance) <=> size(image) AND size(mask) <=> size(image)")
    has_valid_shape = (
        (least(*SIZE_COLUMNS) >= 1)
        & matches_shape(size("image"), SIZE_COLUMNS)
        & sizes_match
    )
    return uploads.withColumn(
        "defect",
        when(~has_valid_shape, "bad_planes").otherwise(header_rejection_reason()),
    )


def with_digest(uploads: DataFrame) -> DataFrame:
    """Add a `digest` column if missing: a hash of the upload's planes."""
    if DIGEST_COLUMN in uploads.columns:
        return uploads
    return uploads.withColumn(
        DIGEST_COLUMN, xxhash64(*PLANE_COLUMNS, *map(size, PLANE_COLUMNS))
    )


def judge_exposures(facts: DataFrame) -> DataFrame:
    """Return each exposure's latest upload and its `status`, given metadata rows with a `defect`."""
    latest_uploads = latest(facts, EXPOSURE, ["upload_id"])
    return latest_uploads.selectExpr("*", "coalesce(defect, 'kept') AS status").drop(
        "defect"
    )


def build_exposure_catalog(uploads: DataFrame, *columns: str) -> DataFrame:
    """Return the keys, `upload_id` and given metadata columns of valid exposures, without pixels."""
    metadata = with_defect(uploads).select(*EXPOSURE, "upload_id", "defect", *columns)
    return judge_exposures(metadata).where("status = 'kept'").drop("status")


def get_latest_exposures(uploads: DataFrame) -> DataFrame:
    """Return each exposure's latest upload with its planes, and a `reason` if it is invalid.

    Deduplication uses only the ID columns, so the planes are read once and are not shuffled.
    """
    uploads = with_copy_id(uploads)
    join_keys = [*EXPOSURE, COPY_ID_COLUMN]
    latest_uploads = latest(
        uploads.select(*join_keys, "upload_id"), EXPOSURE, ["upload_id"]
    )
    validated = with_defect(uploads).withColumnRenamed("defect", "reason")
    return build_image_set(
        latest_uploads.select(*join_keys), validated, join_keys
    ).load()


def get_valid_exposures(uploads: DataFrame) -> DataFrame:
    return get_latest_exposures(uploads).where("reason IS NULL").drop("reason")


def normalize_band(exposures: DataFrame) -> DataFrame:
    """Trim `band` and lowercase its ASCII letters; set a `reason` if the result is null or empty."""
    band = nullif(translate(trim("band"), ascii_uppercase, ascii_lowercase), lit(""))
    reason = coalesce("reason", when(band.isNull(), "no_band"))
    return exposures.withColumns({"band": band, "reason": reason})


def exposures_to_tiles(exposures: DataFrame) -> DataFrame:
    """Convert each exposure to a full-image tile; input that is already tiled is returned unchanged."""
    return (
        exposures
        if "origin" in exposures.columns
        else as_tiles(exposures, ["height", "width"])
    )


def to_image_tiles(exposures: DataFrame) -> DataFrame:
    """Return tiles with only the image plane, as the `data` column."""
    return exposures_to_tiles(exposures).selectExpr(
        *EXPOSURE, *GEOMETRY_COLUMNS, "image AS data"
    )


def exposures_to_cells(exposures: DataFrame, *labels: str, **planes: str) -> DataFrame:
    """Explode exposures or their tiles to one row per pixel, by default with v, variance and mask."""
    planes = planes or {"v": "image", "variance": "variance", "mask": "mask"}
    cells = to_cells(exposures_to_tiles(exposures), [*EXPOSURE, *labels], YX, **planes)
    return cells.selectExpr(*EXPOSURE, *labels, "x", "y", *planes)


def summarize_exposures(exposures: DataFrame) -> DataFrame:
    """Compute pixel counts and statistics of the finite image values for each exposure."""
    pixels = exposures_to_cells(exposures).withColumns(
        {"good": is_good(), "v": finite_or_null("v")}
    )
    return pixels.groupBy(*EXPOSURE).agg(
        count("*").alias("n_pixels"),
        count_if("good").alias("n_good"),
        count("v").alias("n_finite"),
        avg("v").alias("mean_v"),
        F.min("v").alias("min_v"),
        F.max("v").alias("max_v"),
        F.sum("v").alias("sum_v"),
    )


class Planes(NamedTuple):
    """Executor-side view of the three 2-D planes of an exposure or tile."""

    image: np.ndarray
    variance: np.ndarray
    mask: np.ndarray

    @staticmethod
    def blank(shape: Sequence[int]) -> "Planes":
        return Planes(blank(shape, float), blank(shape, float), blank(shape, np.int32))

    def usable(self, reject_mask: int) -> "Planes":
        """Return planes with image and variance as doubles, set to NaN at invalid or flagged pixels."""
        is_valid = (
            np.isfinite(self.image) & (self.variance > 0) & (self.variance < np.inf)
        )
        is_usable = is_valid & (self.mask & reject_mask == 0)
        fill_value = np.float64(np.nan)
        image = np.where(is_usable, self.image, fill_value)
        variance = np.where(is_usable, self.variance, fill_value)
        return Planes(image, variance, self.mask)

    def scaled(self, factor: float) -> "Planes":
        """Rescale the image and variance to a different zero point."""
        return Planes(self.image * factor, self.variance * (factor * factor), self.mask)

    def box(self, origin: Sequence[int], shape: Sequence[int]) -> "Planes":
        window = box_slices(origin, shape)
        return Planes(*(plane[window] for plane in self))


def planes_of(row: tuple) -> Planes:
    shape = getattr(row, "shape", None) or (row.height, row.width)
    return Planes(*(getattr(row, name).reshape(shape) for name in PLANE_COLUMNS))


@dataclass(frozen=True)
class PixelSource:
    """How a task loads a row's planes: the required input `columns` and a `read` function.

    Reading planes from a file inside the task that needs them avoids passing rows of 100 MB or
    more through the JVM.
    """

    columns: tuple[str, ...] = tuple(PLANE_COLUMNS)
    read: Callable[[tuple], Planes] = planes_of
