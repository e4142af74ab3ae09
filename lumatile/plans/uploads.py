"""Incrementally upsert batches of uploads, maintaining the current version of each image."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lumatile.model import EXPOSURE, VOLUME_KEYS
from lumatile.operators.image_set import COPY_ID_COLUMN, with_copy_id
from lumatile.operators.mri import volumes
from lumatile.operators.sky import exposures
from lumatile.operators.staging import checkpoint, broadcast_if_small, stage
from lumatile.sources.store import Table, bucketed_by, create_empty_df, partitioned_by
from lumatile.sources.tables import SCHEMAS

MAX_STATUS_LENGTH = len("bad_zero_point")


@dataclass(frozen=True)
class UploadSpec:
    """The schema, keys and validation rules for one image type.

    The first key is the partition column. Uploads only affect each other within a partition.
    `annotate` adds columns that are stored with a kept upload so later jobs can skip its pixels.
    """

    schema: str
    keys: list[str]
    facts: list[str]
    with_defect: Callable[[DataFrame], DataFrame]
    judge: Callable[[DataFrame], DataFrame]
    annotate: Callable[[DataFrame], DataFrame] = lambda uploads: uploads


VOLUME_SPEC = UploadSpec(
    SCHEMAS["dwi_volumes"],
    VOLUME_KEYS,
    volumes.SIZE_COLUMNS,
    volumes.with_defect,
    volumes.judge_volumes,
)
EXPOSURE_SPEC = UploadSpec(
    SCHEMAS["ccd_exposures"],
    EXPOSURE,
    [],
    exposures.with_defect,
    exposures.judge_exposures,
    exposures.with_digest,
)


class UploadStore:
    """Stores uploads in three tables under one location.

    * `current` holds exactly the uploads with status `kept`, partitioned by subject or visit.
    * `quarantine` holds every upload that was ever rejected, with its pixels and its status at
      the time. A volume with a mismatched shape can be restored if its scan's shape changes.
    * `ledger` holds one metadata row per upload ever seen. All statuses are derived from it.

    The ledger is written last and commits the batch. Until then the batch counts as not loaded,
    and a retry completes the remaining work. A load reads only its own subjects or visits from
    each table.
    """

    def __init__(self, spark: SparkSession, location: str, kind: UploadSpec):
        self._kind, self._folder = kind, kind.keys[0]
        bucketed_layout = bucketed_by(self._folder)
        self._current = Table(
            spark, f"{location}/current", partitioned_by(self._folder).in_place()
        )
        self._quarantine = Table(spark, f"{location}/quarantine", bucketed_layout)
        self._ledger = Table(spark, f"{location}/ledger", bucketed_layout)
        self._fact_names = ["upload_id", *kind.keys, *kind.facts, "defect"]
        empty_df = create_empty_df(spark, kind.schema)
        self._fact_schema = kind.with_defect(empty_df).select(*self._fact_names).schema
        self._annotated_schema = kind.annotate(empty_df).schema

    def current(self, key_filter: DataFrame | None = None) -> DataFrame:
        """Return the kept uploads, optionally limited to the subjects or visits in `key_filter`."""
        return self._current.load(self._kind.schema, key_filter)

    def as_input(self) -> DataFrame:
        """Return the kept uploads, marked as valid so that downstream jobs can skip validation."""
        uploads = self._current.load(self._annotated_schema)
        return uploads.selectExpr(
            "*", "string(NULL) AS defect", f"0L AS {COPY_ID_COLUMN}"
        )

    def quarantine(self, key_filter: DataFrame | None = None) -> DataFrame:
        return self._quarantine.load(f"{self._kind.schema}, status string", key_filter)

    def statuses(self) -> DataFrame:
        """Return the keys and current status of every upload seen so far."""
        return self._statuses(self._ledger.load(self._fact_schema))

    def load(self, batch: DataFrame) -> None:
        """Upsert a batch. Only partitions that receive a new upload are rewritten."""
        batch = with_copy_id(batch)
        grouped = self._kind.with_defect(batch).groupBy(*self._fact_names)
        deduplicated = checkpoint(
            grouped.agg(F.max(COPY_ID_COLUMN).alias(COPY_ID_COLUMN))
        )
        existing_entries = self._ledger.load(self._fact_schema, deduplicated)
        new_entries = stage(
            deduplicated.join(existing_entries, "upload_id", "left_anti")
        )
        if not new_entries.rows:
            return

        affected_partitions = broadcast_if_small(
            new_entries.table.select(self._folder).distinct(), new_entries.rows
        )
        affected_entries = existing_entries.join(
            affected_partitions, self._folder, "left_semi"
        )
        statuses = self._statuses(
            new_entries.table.drop(COPY_ID_COLUMN).unionByName(affected_entries)
        )

        join_keys = ["upload_id", COPY_ID_COLUMN]
        new_uploads = batch.join(
            broadcast_if_small(new_entries.table.select(*join_keys), new_entries.rows),
            join_keys,
            "left_semi",
        )
        self._place(new_uploads.drop(COPY_ID_COLUMN), affected_partitions, statuses)
        self._ledger.append(new_entries.table.drop(COPY_ID_COLUMN))

    def _place(
        self,
        new_uploads: DataFrame,
        affected_partitions: DataFrame,
        statuses: DataFrame,
    ) -> None:
        """Route the affected uploads to the current or quarantine table by status.

        After a partial load, an upload may exist in more than one of the quarantine table, the
        current table and the batch. Its pixels are then read only from the first of these sources.
        """
        quarantined = self.quarantine(affected_partitions).drop("status")
        sources = dict(
            enumerate([quarantined, self.current(affected_partitions), new_uploads])
        )
        candidates = _union_by_name(
            df.selectExpr("upload_id", f"{i} holder") for i, df in sources.items()
        )
        preferred_sources = candidates.groupBy("upload_id").agg(
            F.min("holder").alias("holder")
        )
        routing = stage(statuses.join(preferred_sources, "upload_id"))

        def select_uploads(condition: str) -> DataFrame:
            selected = routing.table.where(condition).select(
                "upload_id", "holder", "status"
            )
            lookup = broadcast_if_small(
                selected, routing.rows, max_entries=MAX_STATUS_LENGTH
            )
            return _union_by_name(
                df.join(lookup.where(f"holder = {i}").drop("holder"), "upload_id")
                for i, df in sources.items()
            )

        self._quarantine.append(
            select_uploads("holder > 0 AND status NOT IN ('kept', 'superseded')")
        )
        partitions = routing.table.groupBy(self._folder).agg(
            expr("any(status = 'kept') AS filled")
        )
        current_uploads = self._kind.annotate(
            select_uploads("status = 'kept'").drop("status")
        )
        self._current.replace_folders(
            current_uploads, emptied=partitions.where("NOT filled")
        )

    def _statuses(self, entries: DataFrame) -> DataFrame:
        latest_statuses = self._kind.judge(entries).select("upload_id", "status")
        return entries.join(latest_statuses, "upload_id", "left").selectExpr(
            "upload_id", *self._kind.keys, "coalesce(status, 'superseded') AS status"
        )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
