"""Store results as named catalog tables that can be queried with SQL.

Tables bucketed by the same keys are co-partitioned, so they join without a shuffle.
This avoids reshuffling the pixel data for every query.
"""

import json
import posixpath
import re
import uuid
from collections.abc import Sequence

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from lumatile.operators.staging import WRITE_OPTIONS
from lumatile.sources.files import claim_output_folder, create_file, qualify_path

TABLE_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")
# Written last to commit a version. Spark's readers skip it because of the leading underscore.
METADATA_FILE = "_table.json"
MANAGED_TABLE_MARKER = "stored by lumatile"
MAX_BUCKETS = 100_000


class Warehouse:
    """Versioned tables under one location, stored in `<name>/<version>` folders.

    Each write creates a new version and then points the catalog entry at it. A failed write thus
    leaves the old table intact, a table can be overwritten from a query over itself, and active
    readers are unaffected. Old versions are never deleted. Metadata is stored with the data, so
    another session can discover the tables without a metastore: see `attach`.

    `buckets` is the bucket count for bucketed tables and defaults to the shuffle partition count.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self.spark, self.location = spark, str(location)
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.buckets = buckets or min(shuffle_partitions, MAX_BUCKETS)
        self._root = qualify_path(spark, self.location)
        self._filesystem, self._base = fs.FileSystem.from_uri(self._root)

    def store(
        self, df: DataFrame, name: str, bucket_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Save `df` as table `name`, bucketed and sorted by `bucket_cols`, and return the table.

        Each bucket is written and read by a single task, so avoid skewed keys.
        """
        self._check_name(name)
        claim_output_folder(self.spark, f"{self.location}/{name}")
        version = max(self._versions(name), default=0) + 1
        folder = f"{self.location}/{name}/{version}"
        if bucket_cols:
            self._write_buckets(df, folder, bucket_cols)
        else:
            df.write.options(**WRITE_OPTIONS).parquet(folder)
        metadata = {
            "columns": df.schema.toNullable().toDDL(),
            "by": [*bucket_cols],
            "buckets": self.buckets,
        }
        with create_file(self._root, f"{name}/{version}/{METADATA_FILE}") as stream:
            stream.write(json.dumps(metadata).encode())
        return self.load(name)

    def load(self, name: str) -> DataFrame:
        """Register the latest committed version of a table in the catalog and return it."""
        self._check_name(name)
        if (version := self._newest(name)) is None:
            raise KeyError(f"{self.location} has no table {name}")
        metadata_path = posixpath.join(self._base, name, str(version), METADATA_FILE)
        with self._filesystem.open_input_file(metadata_path) as stream:
            metadata = json.load(stream)
        quoted_keys = ", ".join(f"`{key.replace('`', '``')}`" for key in metadata["by"])
        bucket_clause = f"CLUSTERED BY ({quoted_keys}) SORTED BY ({quoted_keys}) INTO {metadata['buckets']} BUCKETS"
        folder = self._resolved(f"{self.location}/{name}/{version}")
        folder = re.sub(r"['\\]", r"\\\g<0>", folder)
        # The table is external, so dropping it only removes the catalog entry.
        self.spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        self.spark.sql(
            f"""CREATE TABLE `{name}` ({metadata["columns"]}) USING parquet {bucket_clause if quoted_keys else ""}
                LOCATION '{folder}' COMMENT '{MANAGED_TABLE_MARKER}'"""
        )
        return self.spark.table(f"`{name}`")

    def attach(self) -> list[str]:
        """Register all tables at this location in the session catalog and return their names."""
        names = sorted(
            n
            for n in self._children("")
            if TABLE_NAME_PATTERN.fullmatch(n) and self._newest(n)
        )
        for name in names:
            self.load(name)
        return names

    def _write_buckets(
        self, df: DataFrame, folder: str, bucket_cols: Sequence[str]
    ) -> None:
        """Write bucketed files through a temporary table, since Spark only buckets catalog tables."""
        temp_table = f"lumatile_draft_{uuid.uuid4().hex}"
        writer = (
            df.repartition(self.buckets, *bucket_cols)
            .write.bucketBy(self.buckets, *bucket_cols)
            .sortBy(*bucket_cols)
        )
        writer.saveAsTable(
            temp_table, "parquet", path=self._resolved(folder), **WRITE_OPTIONS
        )
        self.spark.sql(f"DROP TABLE {temp_table}")

    def _resolved(self, folder: str) -> str:
        """Fully qualify a path, since the catalog resolves relative paths against its own folder."""
        return qualify_path(self.spark, folder, for_spark=True)

    def _check_name(self, name: str) -> None:
        if not TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"{name!r} is no table name: use small letters, digits and _"
            )
        if self.spark.catalog.tableExists(name):
            table = self.spark.catalog.getTable(name)
            if (table.tableType, table.description) != (
                "EXTERNAL",
                MANAGED_TABLE_MARKER,
            ):
                raise ValueError(
                    f"{name} names a table or view that lumatile did not store"
                )

    def _newest(self, name: str) -> int | None:
        for version in sorted(self._versions(name), reverse=True):
            metadata_path = posixpath.join(
                self._base, name, str(version), METADATA_FILE
            )
            if self._filesystem.get_file_info(metadata_path).is_file:
                return version
        return None

    def _versions(self, name: str) -> list[int]:
        return [int(child) for child in self._children(name) if child.isdecimal()]

    def _children(self, folder: str) -> list[str]:
        selector = fs.FileSelector(
            posixpath.join(self._base, folder), allow_not_found=True
        )
        return [child.base_name for child in self._filesystem.get_file_info(selector)]
