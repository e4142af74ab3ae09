"""Incremental sky survey: stages are persisted, so a run computes only missing or stale results."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, struct, to_json, xxhash64

from lumatile.model import EXPOSURE, PATCH, WARP_KEYS
from lumatile.operators.image_set import DIGEST_COLUMN, group_fingerprint
from lumatile.operators.sky import detection
from lumatile.operators.sky.background import FIRST_TILE_PREDICATE
from lumatile.operators.sky.detection import MEASUREMENT_COLUMNS, TILE_KEYS
from lumatile.operators.sky.exposures import (
    PLANE_COLUMNS,
    get_latest_exposures,
    with_digest,
)
from lumatile.operators.sky.patches import assign_patches
from lumatile.operators.staging import StagedTable
from lumatile.plans import sky
from lumatile.plans.resuming import StageResults, StageStore
from lumatile.sources.store import prefilter_by_keys

EXPOSURE_KEYS = "visit bigint, ccd int"
PATCH_KEYS = "px int, py int"
SOURCES_SCHEMA = f"""catalog int, source_id bigint, {PATCH_KEYS}, area int,
              {", ".join(f"{name} double" for name in MEASUREMENT_COLUMNS[1:])}"""


@dataclass(frozen=True)
class SurveyResults:
    """Results of each stage after a run. Rejected exposures have a `reason` in `calibrated`."""

    calibrated: StageResults
    patch_list: StageResults
    mosaics: StageResults
    coadds: StageResults
    labels: StageResults
    sources: StageResults

    def report(self) -> DataFrame:
        """Return per-patch exposure and mosaic counts (total and reused), source count and flux."""

        def count_by_patch(df: DataFrame, name: str) -> DataFrame:
            reused_count = count_if("reused").alias(f"n_{name}_reused")
            return df.groupBy(*PATCH).agg(count("*").alias(f"n_{name}"), reused_count)

        patch_exposures = self.patch_list.rows.join(self.calibrated.index, EXPOSURE)
        source_stats = self.sources.rows.groupBy(*PATCH).agg(
            count("*").alias("n_sources"), F.sum("flux").alias("total_flux")
        )
        mosaic_counts = count_by_patch(
            self.mosaics.index.where("n_rows > 0"), "mosaics"
        )
        patch_counts = count_by_patch(patch_exposures, "exposures").join(
            mosaic_counts, PATCH, "left"
        )
        return patch_counts.join(source_stats, PATCH, "left").fillna(0)


@dataclass(frozen=True)
class SurveyStore:
    """Store for the stages `calibrated`, `patch_list`, `mosaics`, `coadds`, `labels` and `sources`.

    Each result has a fingerprint derived from the relevant settings and its inputs' fingerprints.
    Replacing an exposure therefore invalidates only its mosaics, their coadds and the labels of the
    affected detection tiles, and each stage reads only the upstream files it needs. A source can
    span any number of tiles, so the catalog is a single result. It is recomputed from the labels,
    which hold only the significant pixels.

    Uploads that already have a `digest`, such as those from an `UploadStore`, are compared without
    reading their pixels. For `thorough`, see `StageStore`.
    """

    spark: SparkSession
    location: str
    settings: sky.Settings = sky.Settings()
    thorough: bool = False

    def run(self, uploads: DataFrame) -> SurveyResults:
        """Bring every stage up to date with all uploads. The result matches a full recompute."""
        calibrated = self.calibrate(uploads)
        patch_list = self.list_patches(calibrated)
        mosaics = self.mosaic(calibrated, patch_list.rows)
        coadds = self.coadd(mosaics)
        labels = self.label(coadds)
        return SurveyResults(
            calibrated, patch_list, mosaics, coadds, labels, self.measure(labels)
        )

    def calibrate(self, uploads: DataFrame) -> StageResults:
        hashed_exposures = with_digest(get_latest_exposures(uploads))
        exposures = hashed_exposures.drop(DIGEST_COLUMN)
        # xxhash64 skips nulls, so serialize the header as JSON to include its field names.
        header = to_json(
            struct(*sorted(set(hashed_exposures.columns) - set(PLANE_COLUMNS)))
        )
        settings_key = self._recipe(
            "background_bin", "detector", "deblend", "tile_side"
        )

        def compute(missing: StagedTable) -> DataFrame:
            candidates = prefilter_by_keys(exposures, missing.table, EXPOSURE)
            pending = candidates.join(missing.side(), EXPOSURE, "left_semi")
            return sky.build_calibrated_tiles(pending, self.settings)

        target_index = hashed_exposures.select(
            *EXPOSURE, xxhash64(header, settings_key).alias("fingerprint")
        )
        schema = sky.build_calibrated_tiles(exposures, self.settings).schema
        return self._stage("calibrated", EXPOSURE_KEYS).complete(
            target_index, compute, schema
        )

    def list_patches(self, calibrated: StageResults) -> StageResults:
        def compute(missing: StagedTable) -> DataFrame:
            valid_exposures = (
                calibrated.rows_of(missing.side())
                .where("reason IS NULL")
                .where(FIRST_TILE_PREDICATE)
            )
            return assign_patches(valid_exposures, self.settings.sky)

        fingerprint = xxhash64("fingerprint", self._recipe("sky"))
        target_index = calibrated.index.withColumn("fingerprint", fingerprint)
        schema = f"{EXPOSURE_KEYS}, {PATCH_KEYS}"
        return self._stage("patch_list", EXPOSURE_KEYS).complete(
            target_index, compute, schema
        )

    def mosaic(self, calibrated: StageResults, patch_list: DataFrame) -> StageResults:
        def compute(missing: StagedTable) -> DataFrame:
            tiles = calibrated.rows_of(
                patch_list.join(missing.side(), WARP_KEYS).select(*EXPOSURE)
            )
            return sky.build_mosaic_tiles(tiles, self.settings, only=missing.side())

        fingerprint = group_fingerprint(
            "fingerprint", self._recipe("sky", "kernel", "psf_target")
        )
        target_index = (
            patch_list.join(calibrated.index, EXPOSURE)
            .groupBy(*WARP_KEYS)
            .agg(fingerprint)
        )
        no_psf_settings = replace(self.settings, psf_target=None)
        store = self._stage("mosaics", f"visit bigint, {PATCH_KEYS}")
        return store.complete(
            target_index,
            compute,
            sky.build_mosaic_tiles(calibrated.no_rows(), no_psf_settings).schema,
        )

    def coadd(self, mosaics: StageResults) -> StageResults:
        def compute(missing: StagedTable) -> DataFrame:
            return sky.build_coadd_tiles(mosaics.rows_of(missing.side()), self.settings)

        fingerprint = group_fingerprint("fingerprint", self._recipe("zero_point"))
        target_index = mosaics.index.groupBy(*PATCH).agg(fingerprint)
        schema = sky.build_coadd_tiles(mosaics.no_rows(), self.settings).schema
        return self._stage("coadds", PATCH_KEYS).complete(target_index, compute, schema)

    def label(self, coadds: StageResults) -> StageResults:
        detection_args = self.settings.sky, self.settings.detector
        dependent_tiles = detection.explode_dependent_tiles(
            coadds.index, *detection_args
        )

        def compute(missing: StagedTable) -> DataFrame:
            tiles = coadds.rows_of(
                dependent_tiles.join(missing.side(), TILE_KEYS).select(*PATCH)
            )
            return detection.label_tiles(tiles, *detection_args, only=missing.side())

        fingerprint = group_fingerprint(*PATCH, "fingerprint", self._recipe("detector"))
        store = self._stage("labels", "tile_x bigint, tile_y bigint")
        return store.complete(
            dependent_tiles.groupBy(*TILE_KEYS).agg(fingerprint),
            compute,
            detection.LABELLED_PIXEL_SCHEMA,
        )

    def measure(self, labels: StageResults) -> StageResults:
        def compute(_missing: StagedTable) -> DataFrame:
            footprints = detection.merge_tile_labels(labels.rows)
            sources = detection.measure_sky_sources(footprints, self.settings.sky)
            return sources.withColumn("catalog", lit(0))

        fingerprint = group_fingerprint(*TILE_KEYS, "fingerprint")
        target_index = (
            labels.index.agg(fingerprint).fillna(0).withColumn("catalog", lit(0))
        )
        results = self._stage("sources", "catalog int").complete(
            target_index, compute, SOURCES_SCHEMA
        )
        return replace(results, hidden=("catalog",))

    def _stage(self, name: str, key_schema: str) -> StageStore:
        return StageStore(
            self.spark, f"{self.location}/{name}", key_schema, self.thorough
        )

    def _recipe(self, *setting_names: str) -> Column:
        return lit(repr([getattr(self.settings, name) for name in setting_names]))
