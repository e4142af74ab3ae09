"""A quick-look coadd, updated incrementally as warped pixels arrive.

A warp may span several batches, so a single per-warp weight cannot be computed. Each sample is
weighted by its own inverse variance instead, which reduces the coadd to a set of running sums.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from lumatile.functions.pixels import is_clean
from lumatile.model import FULL_PATCHES, PATCH_PIXEL_KEYS, WARP_KEYS, SkyMap
from lumatile.operators.sky.coadd import deduplicate_headers, zero_point_scale
from lumatile.operators.staging import checkpoint, lookup, stage
from lumatile.sources.files import exists
from lumatile.sources.store import Table, partitioned_by, partitioned_by_patch, save

SUM_COLUMNS = ["n_visits", "weight", "flux"]
SCHEMA = "px int, py int, x int, y int, n_visits bigint, weight double, flux double"


def maintain_coadd(
    pixels: DataFrame, headers: DataFrame, output: str, sky: SkyMap = FULL_PATCHES
) -> DataStreamWriter:
    """Merge a stream of warp pixels into the `sums` table, overwriting only affected partitions.

    A partition holds one full-size patch, or the small patches of `sky` in an area of that size. A
    stream must be resumed with the same sky map.

    To avoid double counting on retry, the merged patches are first staged in `pending` under the
    batch id. A replayed batch finds them there, skips the merge and only publishes them.
    """
    header_scales = deduplicate_headers(headers).select(
        *WARP_KEYS, zero_point_scale().alias("scale")
    )
    valid_scales = stage(header_scales.where("scale IS NOT NULL")).side()
    weighted_samples = lookup(
        pixels.where(is_clean()), valid_scales, WARP_KEYS
    ).selectExpr(
        *PATCH_PIXEL_KEYS,
        "1L AS n_visits",
        "try_divide(1D, scale * scale * variance) AS weight",
        "try_divide(double(v), scale * variance) AS flux",
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        pending_dir = f"{output}/pending"
        sums_table = Table(spark, f"{output}/sums", partitioned_by_patch(sky))
        batch_dir = f"{pending_dir}/batch={batch_id}"
        if not (exists(spark, f"{pending_dir}/_SUCCESS") and exists(spark, batch_dir)):
            increments = checkpoint(_sum_by_pixel(batch_df))
            merged = _sum_by_pixel(
                increments.union(sums_table.load(SCHEMA, increments))
            )
            pending_df = merged.withColumn("batch", lit(batch_id))
            save(pending_df, pending_dir, partitioned_by("batch").in_place())
        sums_table.replace_folders(Table(spark, batch_dir).load(SCHEMA))

    return weighted_samples.writeStream.foreachBatch(merge_batch).option(
        "checkpointLocation", f"{output}/progress"
    )


def _sum_by_pixel(df: DataFrame) -> DataFrame:
    return df.groupBy(*PATCH_PIXEL_KEYS).agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS)
    )


def read_coadd(spark: SparkSession, output: str) -> DataFrame:
    """Read the current coadd: n_visits, v and variance for every pixel with at least one sample."""
    sums = Table(spark, f"{output}/sums").load(SCHEMA)
    coadd_exprs = [
        "try_divide(flux, weight) AS v",
        "try_divide(1D, weight) AS variance",
    ]
    return sums.selectExpr(*PATCH_PIXEL_KEYS, "n_visits", *coadd_exprs)
