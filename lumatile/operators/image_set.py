"""Filter and label images without shuffling their pixel data."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from lumatile.operators.staging import checkpoint, broadcast_if_small, stage

COPY_ID_COLUMN = "copy_id"
# Optional catalog column holding each image's content hash.
DIGEST_COLUMN = "digest"


@dataclass(frozen=True)
class ImageSet:
    """A narrow catalog with one row per selected image, paired with the wide table of pixel data.

    Version selection, filtering and parameter joins all run on the catalog, which is thousands
    of times smaller. `load` then scans the pixel data once, and needs no shuffle as long as the
    catalog can be broadcast.
    """

    catalog: DataFrame
    pixels: DataFrame
    link: list[str]
    max_images: int

    def load(self) -> DataFrame:
        """Return the catalog's images joined with their pixel data."""
        catalog = broadcast_if_small(self.catalog.drop(DIGEST_COLUMN), self.max_images)
        return self.pixels.join(catalog, self.link).drop(COPY_ID_COLUMN)

    def where(self, condition: Column | str) -> "ImageSet":
        return replace(self, catalog=self.catalog.where(condition))

    def label(self, **columns: Column) -> "ImageSet":
        return replace(self, catalog=self.catalog.withColumns(columns))

    def restrict(self, other: DataFrame, on: Sequence[str]) -> "ImageSet":
        """Keep only the images that have a match in `other` (left semi join)."""
        return replace(self, catalog=self.catalog.join(other, list(on), "left_semi"))

    def exclude(self, other: DataFrame, on: Sequence[str]) -> "ImageSet":
        """Keep only the images that have no match in `other` (left anti join)."""
        return replace(self, catalog=self.catalog.join(other, list(on), "left_anti"))

    def attach(self, labels: DataFrame, on: Sequence[str]) -> "ImageSet":
        """Inner join `labels`, which must be unique by `on`. Unmatched images are dropped."""
        return replace(self, catalog=self.catalog.join(labels, list(on)))

    def with_depth(self, keys: Sequence[str]) -> "ImageSet":
        """Add `depth`, the number of images that share the keys."""
        return self.attach(
            self.catalog.groupBy(*keys).agg(count("*").alias("depth")), keys
        )

    def fingerprints(
        self, keys: Sequence[str], *dependencies: Column | str
    ) -> DataFrame:
        """Return a `fingerprint` per key of its image contents and the result's other inputs."""
        return self.catalog.groupBy(*keys).agg(
            group_fingerprint(DIGEST_COLUMN, *dependencies)
        )

    def staged(self) -> "ImageSet":
        """Checkpoint the catalog so that it can be reused without recomputation."""
        catalog = stage(self.catalog)
        return replace(self, catalog=catalog.table, max_images=catalog.rows)


def group_fingerprint(*columns: Column | str) -> Column:
    """Return an order-independent hash aggregate over a group's rows, which must be distinct."""
    return bit_xor(xxhash64(*columns)).alias("fingerprint")


def build_image_set(
    catalog: DataFrame, pixels: DataFrame, join_keys: Sequence[str]
) -> ImageSet:
    """Checkpoint and count a catalog, and pair it with its pixel data."""
    staged = stage(catalog)
    return ImageSet(staged.table, pixels, list(join_keys), staged.rows)


def with_copy_id(uploads: DataFrame) -> DataFrame:
    """Ensure that each row has a stable `copy_id` that distinguishes it from its duplicates.

    Tables read through `sources.tables` already have one, derived from each row's position in
    its file. Any other table is assigned ids and checkpointed.
    """
    if COPY_ID_COLUMN in uploads.columns:
        return uploads
    return checkpoint(uploads.withColumn(COPY_ID_COLUMN, monotonically_increasing_id()))


def latest(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key. Intended for narrow rows.

    This uses an aggregation, so older versions and duplicates are reduced before the shuffle.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in version_cols
    ]
    latest_record = F.max(struct(*version_cols, *value_cols)).alias("newest")
    return df.groupBy(*keys).agg(latest_record).select(*keys, "newest.*")


def in_first_n_keys(df: DataFrame, key: str, n: int) -> Column:
    """Return a predicate that matches the `n` smallest keys of `df`, for trial runs.

    It is a plain comparison, so it can be pushed down to skip the pixel data of all other keys.
    """
    (max_key,) = df.select(key).distinct().orderBy(key).limit(n).agg(F.max(key)).first()
    return col(key) <= max_key


def deduplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Deduplicate by `upload_id`, choosing the row to keep without shuffling the wide rows."""
    uploads = with_copy_id(uploads)
    ids_to_keep = uploads.groupBy("upload_id").agg(
        F.max(COPY_ID_COLUMN).alias(COPY_ID_COLUMN)
    )
    return build_image_set(ids_to_keep, uploads, ["upload_id", COPY_ID_COLUMN]).load()
