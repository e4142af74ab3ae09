"""Store results as plain Parquet tables, overwritten in full or by partition."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array
from pyspark.sql.types import StructType

from lumatile.model import FULL_PATCHES, SkyMap
from lumatile.operators.staging import WRITE_OPTIONS
from lumatile.sources.files import claim_output_folder, exists

# Maximum number of partitions or keys to push down to the scan for pruning. Larger sets are
# filtered with a join.
MAX_NAMED_PARTS = 10_000
# Maximum number of ranges per key in a filter that is evaluated for every pixel.
MAX_RANGES = 16
BUCKETS = 16


@dataclass(frozen=True)
class Layout:
    """The partitioning of a table and the sort order within its files.

    `folder` is the partition column: either an existing column or a hidden one computed by the
    SQL expression `derived`. `key` is the lookup key within a partition.

    Unless `gather` is False, rows are shuffled by partition before writing. A derived partition
    can be arbitrarily large, so adaptive execution splits it across tasks.
    """

    folder: str | None = None
    derived: str | None = None
    order: tuple[str, ...] = ()
    key: str | None = None
    gather: bool = True

    def in_place(self) -> "Layout":
        """Return the same partitioning without shuffling or sorting, for rows with large images."""
        return replace(self, order=(), gather=False)

    def located(self, rows: DataFrame) -> DataFrame:
        return (
            rows.selectExpr("*", f"{self.derived} AS {self.folder}")
            if self.derived
            else rows
        )


def partitioned_by(key: str) -> Layout:
    """Return a layout with one partition per key, so each can be overwritten independently.

    A single task writes each key's rows. Use `in_place` if a key can have more than one image.
    """
    return Layout(key)


def bucketed_by(key: str, *order: str) -> Layout:
    """Return a sorted layout with a fixed number of hash buckets, for tables written in full.

    A lookup reads one bucket and skips data within it using Parquet statistics. Unlike
    partitioning by key, this avoids writing many small files when there are many small keys.
    """
    return Layout("bucket", f"pmod(xxhash64({key}), {BUCKETS})", (key, *order), key)


def patches_per_partition_side(sky: SkyMap) -> int:
    """Return the number of patches along one side of an area the size of a full patch."""
    return max(FULL_PATCHES.patch_size // sky.patch_size, 1)


def partitioned_by_patch(sky: SkyMap = FULL_PATCHES) -> Layout:
    """Return a layout with one partition per full-size patch, for incrementally updated tables.

    Smaller patches share the partition of a full-size area: the overhead of writing, committing
    and listing a file for each would far exceed the cost of its few pixels.
    """
    side = patches_per_partition_side(sky)
    partition_expr = f"shiftleft(px div {side}, 32) + py div {side}"
    return Layout("patch" if side == 1 else "area", partition_expr, ("px", "py"))


def clustered_by_patch(sky: SkyMap) -> Layout:
    """Return a layout sorted by patch, for tables written in full.

    Each partition covers an area the size of a full patch, which keeps files large and the
    partition count low regardless of the patch size.
    """
    side = patches_per_partition_side(sky)
    regions_per_row = -(-sky.patches_per_side // side)
    return Layout(
        "region", f"(px div {side}) * {regions_per_row} + py div {side}", ("px", "py")
    )


@dataclass(frozen=True)
class Table:
    """A Parquet table that reads back with the same columns it was written with."""

    spark: SparkSession
    path: str
    layout: Layout = Layout()

    def save(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        self._writer(rows, "static").parquet(self.path, "overwrite")
        return self._read(rows.schema).selectExpr(*rows.columns)

    def save_with_rejects(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Overwrite the table and quarantine the rows that have a `reason`, in a single pass.

        Rows go to the partitions `outcome=accepted` and `outcome=rejected`; both are returned.
        """
        labeled = with_outcome(rows)
        self._writer(labeled, "static", "outcome").parquet(self.path, "overwrite")
        stored = self._read(labeled.schema)
        accepted, rejected = (
            stored.where(f"outcome = '{outcome}'").selectExpr(*rows.columns)
            for outcome in ("accepted", "rejected")
        )
        return accepted.drop("reason"), rejected

    def append(self, rows: DataFrame) -> None:
        self._writer(rows, "static").parquet(self.path, "append")

    def replace_folders(
        self, rows: DataFrame, emptied: DataFrame | None = None
    ) -> None:
        """Overwrite only the partitions in `rows`, and clear those of the keys in `emptied`.

        A partition is cleared by writing a placeholder row of nulls, which `load` filters out.
        This keeps the whole change in a single commit.
        """
        if emptied is not None:
            rows = rows.unionByName(
                emptied.select(self.layout.folder), allowMissingColumns=True
            )
        self._writer(rows, "dynamic").parquet(self.path, "overwrite")

    def load(
        self, schema: StructType | str, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist.

        If `near` is given, read only the partitions of its rows or, in a bucketed table, their
        keys. The schema's first non-partition column must be null only in placeholder rows.
        """
        schema = _parse_schema(schema)
        if not exists(self.spark, self.path):
            return create_empty_df(self.spark, schema)
        non_null_col = next(name for name in schema.names if name != self.layout.folder)
        rows = self._read(schema) if near is None else self._read_near(schema, near)
        return rows.where(f"{non_null_col} IS NOT NULL").selectExpr(*schema.names)

    def _read_near(self, schema: StructType, near: DataFrame) -> DataFrame:
        """Read the partitions matching `near`, by path if there are few, to avoid listing all."""
        partition_col = self.layout.folder
        key = self.layout.key
        keys_df = (
            self.layout.located(near)
            .select(*filter(None, (partition_col, key)))
            .distinct()
        )
        key_rows = keys_df.limit(MAX_NAMED_PARTS + 1).collect()
        if len(key_rows) > MAX_NAMED_PARTS:
            return self._read(schema).join(keys_df, keys_df.columns, "left_semi")
        paths = {
            f"{self.path}/{partition_col}={row[partition_col]}" for row in key_rows
        }
        if not (paths := sorted(path for path in paths if exists(self.spark, path))):
            return create_empty_df(self.spark, schema)
        rows = self._read(schema, *paths)
        return rows.where(_build_in_predicate(key, key_rows)) if key else rows

    def _read(self, schema: StructType, *partition_paths: str) -> DataFrame:
        derived_fields = (
            _parse_schema(f"{self.layout.folder} bigint") if self.layout.derived else []
        )
        reader = self.spark.read.schema(StructType([*schema, *derived_fields]))
        return reader.option("basePath", self.path).parquet(
            *partition_paths or [self.path]
        )

    def _writer(
        self, rows: DataFrame, overwrite_mode: str, *outer_cols: str
    ) -> DataFrameWriter:
        claim_output_folder(self.spark, self.path)
        layout = self.layout
        partition_cols = [*outer_cols, layout.folder] if layout.folder else outer_cols
        rows = layout.located(rows)
        if layout.gather and layout.derived:
            rows = rows.hint("rebalance", *partition_cols)
        elif layout.gather and layout.folder:
            rows = rows.repartition(
                self.spark.sparkContext.defaultParallelism, *partition_cols
            )
        if layout.order:
            rows = rows.sortWithinPartitions(*partition_cols, *layout.order)
        writer = rows.write.partitionBy(*partition_cols)
        return writer.options(partitionOverwriteMode=overwrite_mode, **WRITE_OPTIONS)


def save(rows: DataFrame, path: str, layout: Layout = Layout()) -> DataFrame:
    """Overwrite a table and read it back."""
    return Table(rows.sparkSession, path, layout).save(rows)


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter each integer key column by its values in `keys_df`, so the scan can skip files.

    Large key sets fall back to min/max ranges. In either case the columns are filtered
    independently, so a join must follow to select the exact rows.
    """
    key_rows = keys_df.select(*keys).distinct().limit(MAX_NAMED_PARTS + 1).collect()
    if len(key_rows) <= MAX_NAMED_PARTS:
        return rows.where(
            " AND ".join(_build_range_predicate(key, key_rows) for key in keys)
        )
    ranges = keys_df.agg(*(array(F.min(key), F.max(key)) for key in keys)).first()
    return rows.where(
        " AND ".join(f"{k} BETWEEN {a} AND {b}" for k, (a, b) in zip(keys, ranges))
    )


def _build_in_predicate(key: str, key_rows: list) -> str:
    return f"{key} IN ({', '.join({str(row[key]) for row in key_rows}) or 'NULL'})"


def _build_range_predicate(key: str, key_rows: list) -> str:
    """Build an IN predicate for a few values, or else BETWEEN ranges split at the widest gaps."""
    if len(values := {row[key] for row in key_rows}) <= MAX_RANGES:
        return _build_in_predicate(key, key_rows)
    gaps = sorted(pairwise(sorted(values)), key=lambda gap: gap[0] - gap[1])[
        : MAX_RANGES - 1
    ]
    bounds = sorted(
        [min(values), max(values), *(bound for gap in gaps for bound in gap)]
    )
    return f"({' OR '.join(f'{key} BETWEEN {a} AND {b}' for a, b in zip(bounds[::2], bounds[1::2]))})"


def with_outcome(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("*", "if(reason IS NULL, 'accepted', 'rejected') AS outcome")


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    null_exprs = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
        for f in _parse_schema(schema)
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def _parse_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
