"""Resume a stage from its previously stored results.

Only planning ignores corrupt files, and anything it cannot read or verify is recomputed. Results
are then read strictly, so corruption missed during planning fails the run instead of dropping rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, concat, expr, lit, struct, xxhash64
from pyspark.sql.types import StructType

from lumatile.operators.image_set import ImageSet
from lumatile.operators.staging import (
    WRITE_OPTIONS,
    StagedTable,
    broadcast_if_small,
    stage,
)
from lumatile.sources.files import claim_output_folder, exists, qualify_path
from lumatile.sources.seals import (
    CHECKSUM_SCHEMA,
    find_damaged_files,
    compute_checksums,
)
from lumatile.sources.store import Table, create_empty_df

INDEX_ENTRY_SCHEMA = f"fingerprint bigint, made_in int, n_rows bigint, files array<struct<{CHECKSUM_SCHEMA}>>"


def with_fingerprints(
    results: DataFrame,
    inputs: ImageSet,
    keys: Sequence[str],
    *fingerprint_columns: Column | str,
) -> DataFrame:
    """Add the `fingerprint` of each result's inputs and a per-row `checksum`."""
    fingerprints = broadcast_if_small(
        inputs.fingerprints(keys, *fingerprint_columns), inputs.max_images
    )
    return results.withColumn("checksum", _checksum(results.columns)).join(
        fingerprints, list(keys)
    )


def resume_stage(
    table: Table,
    schema: str,
    inputs: ImageSet,
    compute: Callable[[DataFrame], DataFrame],
    *fingerprint_columns: Column | str,
) -> DataFrame:
    """Run a stage that produces one image per key, skipping keys already complete in `table`.

    The table is partitioned by key. An image is complete if its fingerprint matches `inputs` and
    `fingerprint_columns`, and the tiles with valid checksums cover its full extent. A truncated,
    corrupt or missing part file makes it incomplete. Complete images are neither recomputed nor
    rewritten. Returns the tiles for all input keys, with a `reused` flag.
    """
    spark, key = table.spark, table.layout.folder
    stored_schema = StructType.fromDDL(f"{schema}, fingerprint bigint, checksum bigint")
    tiles = _read_ignoring_corrupt_files(spark, table.path, stored_schema)
    valid_tiles = tiles.where(
        col("checksum") == _checksum(StructType.fromDDL(schema).names)
    )

    is_complete_expr = "sum(size(data)) = max(aggregate(extent, 1L, (cells, n) -> cells * n)) AS reused"
    stored_images = valid_tiles.groupBy(key, "fingerprint").agg(expr(is_complete_expr))
    expected_fingerprints = inputs.fingerprints([key], *fingerprint_columns)
    reusable_images = stored_images.where("reused").join(
        expected_fingerprints, expected_fingerprints.columns
    )
    reused_keys = stage(reusable_images.drop("fingerprint"))
    pending_inputs = inputs.exclude(reused_keys.side(), [key]).staged()
    if pending_inputs.max_images:
        table.replace_folders(
            with_fingerprints(
                compute(pending_inputs.load()),
                pending_inputs,
                [key],
                *fingerprint_columns,
            )
        )
    all_keys = (
        pending_inputs.catalog.selectExpr(key, "false AS reused")
        .distinct()
        .union(reused_keys.table)
    )
    return table.load(schema, all_keys).join(
        broadcast_if_small(all_keys, reused_keys.rows + pending_inputs.max_images), key
    )


@dataclass(frozen=True)
class StageResults:
    """A stage's output rows and an `index` with each key's fingerprint, n_rows and `reused` flag."""

    store: "StageStore"
    schema: StructType
    index: DataFrame
    max_results: int
    hidden: tuple[str, ...] = ()

    @cached_property
    def rows(self) -> DataFrame:
        return self._read(StagedTable(self.index, self.max_results, {}))

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the result rows matching `keys_df`, opening only the files that contain them."""
        return self._read(stage(self.index.join(keys_df, keys_df.columns, "left_semi")))

    def no_rows(self) -> DataFrame:
        return create_empty_df(self.store.spark, self.schema).drop(*self.hidden)

    def _read(self, entries: StagedTable) -> DataFrame:
        spark, path = self.store.spark, self.store.path
        # Collect only the file names to the driver, as Spark does when it lists a directory.
        files = (
            entries.table.selectExpr("explode(files.file_path)").distinct().collect()
        )
        if not files:
            return self.no_rows()
        reader = _create_checksum_reader(
            spark, StructType([*self.schema, *StructType.fromDDL("run int")])
        )
        paths = [f"{path}/{name}" for (name,) in files]
        rows = reader.load(paths, "parquet", basePath=f"{path}/rows")
        current_versions = entries.table.selectExpr(
            *self.store.key_names, "made_in AS run"
        )
        current_rows = rows.join(
            broadcast_if_small(current_versions, entries.rows),
            current_versions.columns,
            "left_semi",
        )
        return current_rows.drop("run", *self.hidden)


@dataclass(frozen=True)
class StageStore:
    """Append-only store of results by key, for stages with too many keys to partition by key.

    A run that changes anything writes its computed rows to `rows/run=<n>`, then writes
    `index/run=<n>`, which lists every current result with its fingerprint, run number, row count
    and file checksums. With `thorough`, planning reads all those files, so it also detects and
    repairs corruption that left a file's size and modification time unchanged.
    """

    spark: SparkSession
    path: str
    keys: str
    thorough: bool = False

    @cached_property
    def key_names(self) -> list[str]:
        return StructType.fromDDL(self.keys).names

    def complete(
        self,
        requested: DataFrame,
        compute: Callable[[StagedTable], DataFrame],
        schema: StructType | str,
    ) -> StageResults:
        """Return the results for `requested`, which holds distinct keys and their input `fingerprint`.

        A stored result is reused if its fingerprint matches and all its files are intact.
        `compute` receives only the missing keys and is not called if there are none.
        """
        schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        run = self._next_run()
        index_schema = StructType.fromDDL(f"{self.keys}, {INDEX_ENTRY_SCHEMA}")
        plan = stage(
            self._plan(requested, run),
            missing=expr("count_if(made_in IS NULL)"),
            changed=expr("count_if(wanted != listed)"),
        )
        index = plan.table.where("wanted").select(*index_schema.names)

        if n_missing := plan.metrics["missing"]:
            missing_keys = index.where("made_in IS NULL").select(
                *self.key_names, "fingerprint"
            )
            rows = compute(StagedTable(missing_keys.drop("fingerprint"), n_missing, {}))
            new_entries = missing_keys.join(
                self._write(rows, schema, run), self.key_names, "left"
            )
            new_entries = new_entries.withColumn("made_in", lit(run)).fillna(
                0, ["n_rows"]
            )
            index = index.where("made_in IS NOT NULL").unionByName(new_entries)
        if n_missing or plan.metrics["changed"]:
            index_dir = f"{claim_output_folder(self.spark, self.path)}/index/run={run}"
            index.write.parquet(index_dir)
            index = _create_checksum_reader(self.spark, index_schema).parquet(index_dir)
        return StageResults(
            self, schema, index.withColumn("reused", col("made_in") != run), plan.rows
        )

    def _write(self, rows: DataFrame, schema: StructType, run: int) -> DataFrame:
        """Write a run's rows and return the row count and file checksums for each key."""
        rows_dir = f"{claim_output_folder(self.spark, self.path)}/rows/run={run}"
        rows.select(*schema.names).write.options(**WRITE_OPTIONS).parquet(rows_dir)
        file_path_col = concat(lit(f"rows/run={run}/"), "_metadata.file_name").alias(
            "file_path"
        )
        written_rows = (
            _create_checksum_reader(self.spark, schema)
            .parquet(rows_dir)
            .select(*self.key_names, file_path_col)
        )
        row_counts = written_rows.groupBy(written_rows.columns).count()
        checksums = compute_checksums(row_counts, qualify_path(self.spark, self.path))
        files_col = collect_list(struct(*checksums.columns)).alias("files")
        grouped_by_key = row_counts.join(checksums, "file_path").groupBy(
            *self.key_names
        )
        return grouped_by_key.agg(F.sum("count").alias("n_rows"), files_col)

    def _plan(self, requested: DataFrame, run: int) -> DataFrame:
        """Full outer join requested and stored results, flagging those `listed` in the latest index."""
        keys = self.key_names
        index_schema = StructType.fromDDL(f"{self.keys}, {INDEX_ENTRY_SCHEMA}, run int")
        requested = requested.selectExpr(*keys, "fingerprint", "true AS wanted")
        entries = _read_ignoring_corrupt_files(
            self.spark, f"{self.path}/index", index_schema
        )
        if run:
            entries = entries.where("n_rows = 0 OR files IS NOT NULL")
            requested = stage(requested).table
            checksums = entries.join(
                requested, [*keys, "fingerprint"], "semi"
            ).selectExpr("inline(files)")
            damaged_files = find_damaged_files(
                checksums, qualify_path(self.spark, self.path), self.thorough
            )
            entry_files = entries.selectExpr(
                *keys, "made_in", "explode(files.file_path) AS file_path"
            )
            entries = entries.join(
                entry_files.join(damaged_files, "file_path"), [*keys, "made_in"], "anti"
            )
        latest_versions = entries.groupBy(*keys, "fingerprint").agg(
            expr("max(struct(made_in, n_rows, files)) AS newest"),
            expr(f"max(run) = {run - 1} AS listed"),
        )
        joined = requested.join(latest_versions, [*keys, "fingerprint"], "full").select(
            "*", "newest.*"
        )
        return joined.drop("newest").fillna(False, ["wanted", "listed"])

    def _next_run(self) -> int:
        run = 0
        while any(
            exists(self.spark, f"{self.path}/{subdir}/run={run}")
            for subdir in ("rows", "index")
        ):
            run += 1
        return run


def _checksum(columns: Sequence[str]) -> Column:
    return xxhash64(*sorted(columns))


def _create_checksum_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    return spark.read.schema(schema).option(
        "parquet.page.verify-checksum.enabled", True
    )


def _read_ignoring_corrupt_files(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    return (
        _create_checksum_reader(spark, schema)
        .option("ignoreCorruptFiles", True)
        .parquet(path)
    )
