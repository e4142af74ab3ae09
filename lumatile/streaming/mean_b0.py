"""Maintain each subject's mean b0 (unweighted) image as volumes arrive and are replaced."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import uuid, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from lumatile.model import SUBJECT_KEYS, VOLUME_KEYS
from lumatile.operators.image_set import COPY_ID_COLUMN
from lumatile.operators.mri.masking import mean_b0
from lumatile.operators.mri.volumes import SIZE_COLUMNS, load_valid_volumes, with_defect
from lumatile.operators.staging import checkpoint, stage
from lumatile.operators.tiles import BOX_SCHEMA
from lumatile.sources.store import Table, bucketed_by, partitioned_by

SCHEMA = f"subject_id bigint, extent array<int>, {BOX_SCHEMA}, n_images int, data array<double>"


def maintain_mean_b0(
    uploads: DataFrame, gradients: DataFrame, output: str
) -> DataStreamWriter:
    """Maintain the `means` table, overwriting only the subject partitions affected by each batch.

    A new upload can supersede an old one, or even change its scan's expected shape, so running sums
    are not enough. The `history` table stores what is needed to recompute a subject: the metadata
    of every upload and the voxels of valid b0 volumes. Retries are idempotent, since a replayed
    batch only appends duplicates there, which are deduplicated on read.
    """
    b0_keys = stage(gradients.where("is_b0").select(*VOLUME_KEYS, "is_b0")).side()
    flagged_uploads = with_defect(uploads).join(b0_keys, VOLUME_KEYS, "left")
    voxels_expr = "if(is_b0 AND defect IS NULL, voxels, NULL) AS voxels"
    pruned_uploads = flagged_uploads.selectExpr(
        "upload_id", *VOLUME_KEYS, *SIZE_COLUMNS, "defect", voxels_expr
    )

    def update_means(batch_df: DataFrame, _batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch_df = checkpoint(batch_df.withColumn(COPY_ID_COLUMN, xxhash64(uuid())))
        history = Table(spark, f"{output}/history", bucketed_by("subject_id"))
        history.append(batch_df)

        subjects = stage(batch_df.select(*SUBJECT_KEYS).distinct())
        history_df = history.load(batch_df.schema, subjects.table).join(
            subjects.side(), SUBJECT_KEYS, "left_semi"
        )
        volumes = load_valid_volumes(history_df).restrict(b0_keys, VOLUME_KEYS)
        subjects_without_b0 = subjects.table.join(
            volumes.catalog, SUBJECT_KEYS, "left_anti"
        )
        _get_means_table(spark, output).replace_folders(
            mean_b0(volumes.load()), subjects_without_b0
        )

    return pruned_uploads.writeStream.foreachBatch(update_means).option(
        "checkpointLocation", f"{output}/progress"
    )


def read_means(spark: SparkSession, output: str) -> DataFrame:
    """Read the current mean images as tiles."""
    return _get_means_table(spark, output).load(SCHEMA)


def _get_means_table(spark: SparkSession, output: str) -> Table:
    return Table(spark, f"{output}/means", partitioned_by("subject_id"))
