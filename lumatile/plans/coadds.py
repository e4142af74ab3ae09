"""Image coaddition jobs: sigma-clipped sums, weighted means and difference imaging."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from lumatile.model import FULL_PATCHES, PATCH, PATCH_PIXEL_KEYS, WARP_KEYS, SkyMap
from lumatile.operators.clipping import ClipRule, ClipResult, sigma_clip
from lumatile.operators.sky import coadd, transients
from lumatile.operators.sky.differencing import (
    KernelMatchConfig,
    pack_warps,
    difference_images,
    explode_difference_pixels,
    extract_warp_kernels,
)
from lumatile.operators.sky.patches import stitch_patches
from lumatile.operators.staging import checkpoint, lookup, stage
from lumatile.plans.loading import load_stack_dumps
from lumatile.sources.store import (
    Table,
    clustered_by_patch,
    partitioned_by_patch,
    patches_per_partition_side,
    prefilter_by_keys,
    save,
)

log = logging.getLogger(__name__)

TWO_PASS_CLIP_RULE = ClipRule(k=5, passes=2)
CONVERGED_CLIP_RULE = ClipRule(k=5, passes=None, closed=True, population=True)


def clipped_coadd_from_csv(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    rule: ClipRule = TWO_PASS_CLIP_RULE,
) -> DataFrame:
    """Compute the sigma-clipped sum per pixel from a directory or DataFrame of `x,y,t,v` lines.

    Writes `coadd`, `rejected_lines` and `clip_report` (the sample count after each pass).
    """
    samples = checkpoint(load_stack_dumps(spark, source, output).drop("t"))
    return _store_clipped_coadd(sigma_clip(samples, ["x", "y"], "v", rule), output)


def clipped_coadd_from_warps(
    pixels: DataFrame, sky: SkyMap, output: str, rule: ClipRule = TWO_PASS_CLIP_RULE
) -> DataFrame:
    """Compute the sigma-clipped sum of visits per sky grid pixel. Writes `coadd` and `clip_report`."""
    samples = stitch_patches(coadd.select_finite_samples(pixels), sky)
    return _store_clipped_coadd(
        sigma_clip(samples, ["grid_x", "grid_y"], "v", rule), output
    )


def _store_clipped_coadd(clip_result: ClipResult, output: str) -> DataFrame:
    spark = clip_result.samples.sparkSession
    sample_counts = clip_result.samples_left()
    log.info("samples at the start and after each pass: %s", sample_counts)
    counts_expr = f"posexplode(array({', '.join(f'{n}L' for n in sample_counts)})) AS (pass_no, n_samples)"
    save(spark.sql(f"SELECT {counts_expr}"), f"{output}/clip_report")
    sums = clip_result.groups().selectExpr(
        *clip_result.by, "n_samples", "n_used", "total AS coadd"
    )
    return save(sums, f"{output}/coadd")


def build_sigma_clipped_coadd(
    pixels: DataFrame, sky: SkyMap, output: str, rule: ClipRule = CONVERGED_CLIP_RULE
) -> DataFrame:
    """Sum visits per patch pixel after clipping to convergence. Writes `coadd`, clustered by patch."""
    groups = sigma_clip(
        coadd.select_finite_samples(pixels), PATCH_PIXEL_KEYS, "v", rule
    ).groups()
    sums = groups.selectExpr(
        *PATCH_PIXEL_KEYS, "n_samples", "n_used", "n_rounds", "total AS coadd"
    )
    return save(sums, f"{output}/coadd", clustered_by_patch(sky))


def build_weighted_coadd(
    pixels: DataFrame, headers: DataFrame, sky: SkyMap, output: str
) -> DataFrame:
    """Write the weighted mean `coadd`, clustered by patch, and `left_out_warps` with rejection reasons."""
    validated_warps = coadd.validate_warps(pixels, headers)
    rejected_warps = validated_warps.table.where("reason IS NOT NULL").select(
        *WARP_KEYS, "reason"
    )
    save(rejected_warps, f"{output}/left_out_warps")
    weighted_coadd = coadd.compute_weighted_coadd(
        pixels, coadd.contributing(validated_warps)
    )
    return save(weighted_coadd, f"{output}/coadd", clustered_by_patch(sky))


def subtract_templates(
    pixels: DataFrame,
    headers: DataFrame,
    sky: SkyMap,
    output: str,
    match_config: KernelMatchConfig = KernelMatchConfig(),
) -> DataFrame:
    """Subtract the kernel-matched coadd of the other visits from each visit, returning grid pixels.

    Writes the `differences` tiles and `kernels` (with n_usable and n_changed per warp), both
    clustered by patch, and `left_out_warps` with rejection reasons.
    """
    tiles = _store_differences(pixels, headers, sky, output, match_config)
    return explode_difference_pixels(tiles, sky, match_config)


def find_transients(
    pixels: DataFrame,
    headers: DataFrame,
    sky: SkyMap,
    output: str,
    match_config: KernelMatchConfig = KernelMatchConfig(),
    vetting_config: transients.VettingConfig = transients.VettingConfig(),
) -> DataFrame:
    """Write and return the vetted `events`, clustered by patch.

    Also writes the same tables as `subtract_templates`.
    """
    tiles = _store_differences(pixels, headers, sky, output, match_config)
    events = transients.vet_events(
        transients.find_events(tiles, sky, match_config), match_config, vetting_config
    )
    return save(events, f"{output}/events", clustered_by_patch(sky))


def _store_differences(
    pixels: DataFrame,
    headers: DataFrame,
    sky: SkyMap,
    output: str,
    match_config: KernelMatchConfig,
) -> DataFrame:
    packed_warps = pack_warps(pixels, sky)
    validated_warps = coadd.validate_warps(packed_warps, headers)
    tiles = difference_images(
        packed_warps, coadd.contributing(validated_warps), sky, match_config
    ).tiles
    tiles = save(tiles, f"{output}/differences", clustered_by_patch(sky))
    kernels = save(
        extract_warp_kernels(tiles), f"{output}/kernels", clustered_by_patch(sky)
    )
    rejected_warps = validated_warps.table.select(*WARP_KEYS, "reason").join(
        kernels, WARP_KEYS, "left_anti"
    )
    save(rejected_warps.fillna("no_template", ["reason"]), f"{output}/left_out_warps")
    return tiles


class CoaddStore:
    """Weighted coadds that are updated incrementally as warps are added to an archive.

    Manages the `coadd` and `inputs` (contributing warps) tables, both partitioned by patch.

    If `sky` has small patches, several patches share a partition. A rebuilt patch is then appended
    with a higher `build` number to avoid rewriting the rest of the partition. Earlier builds stay
    on disk and are filtered out by `coadd`. A store must always be opened with the same sky map.
    """

    COADD = "px int, py int, x int, y int, n_visits bigint, v double, variance double"
    INPUTS = "visit bigint, px int, py int, weight double, scale double, written_at timestamp_ntz"

    def __init__(self, spark: SparkSession, location: str, sky: SkyMap = FULL_PATCHES):
        self._coadd = Table(spark, f"{location}/coadd", partitioned_by_patch(sky))
        self._inputs = Table(spark, f"{location}/inputs", partitioned_by_patch(sky))
        self._shares_folders = patches_per_partition_side(sky) > 1

    def coadd(self) -> DataFrame:
        if not self._shares_folders:
            return self._coadd.load(self.COADD)
        builds = self._coadd.load(f"{self.COADD}, build int")
        latest_builds = stage(builds.groupBy(*PATCH).agg(F.max("build").alias("build")))
        return lookup(builds, latest_builds.side(), [*PATCH, "build"], "semi").drop(
            "build"
        )

    def inputs(self) -> DataFrame:
        return self._inputs.load(self.INPUTS)

    def summary(self) -> DataFrame:
        """Return the warp count, first and last write times, and pixel totals for each patch."""
        warp_stats = (
            self.inputs()
            .groupBy(*PATCH)
            .agg(
                count("*").alias("n_visits"),
                F.min("written_at").alias("first_written"),
                F.max("written_at").alias("last_written"),
            )
        )
        pixel_totals = (
            self.coadd()
            .groupBy(*PATCH)
            .agg(
                count("*").alias("n_pixels"),
                F.sum("v").alias("sum_v"),
                F.sum("variance").alias("sum_variance"),
            )
        )
        return warp_stats.join(pixel_totals, PATCH)

    def refresh(self, pixels: DataFrame, incoming_headers: DataFrame) -> int:
        """Rebuild the patches affected by new warps and return the number of new contributing warps.

        `incoming_headers` describes the incoming warps, and `pixels` is the full archive. A patch
        is always rebuilt from all its warps, reusing the stored weights of existing ones, so a
        repeated or interrupted run cannot double-count a warp. Other patches are neither
        recomputed nor rewritten.
        """
        headers = checkpoint(coadd.deduplicate_headers(incoming_headers))
        new_headers = stage(
            headers.join(
                self._inputs.load(self.INPUTS, headers), WARP_KEYS, "left_anti"
            )
        )
        if not new_headers.rows:
            return 0
        new_pixels = lookup(
            prefilter_by_keys(pixels, new_headers.table, WARP_KEYS),
            new_headers.side(),
            WARP_KEYS,
            "semi",
        )
        new_warps = coadd.select_contributing_warps(new_pixels, new_headers.table)
        if not new_warps.rows:
            return 0
        stored_inputs = self._inputs.load(self.INPUTS, new_warps.table)
        new_inputs = new_warps.table.select(*stored_inputs.columns)
        existing_inputs = stored_inputs.join(
            new_inputs.select(*PATCH).distinct(), PATCH, "left_semi"
        )
        inputs = stage(new_inputs.unionByName(existing_inputs))
        rebuilt_coadd = coadd.compute_weighted_coadd(
            prefilter_by_keys(pixels, new_warps.table, PATCH), inputs
        )
        if self._shares_folders:
            (last_build,) = (
                self._coadd.load("build int", new_warps.table)
                .agg(F.max("build"))
                .first()
            )
            self._coadd.append(
                rebuilt_coadd.withColumn("build", lit((last_build or 0) + 1))
            )
            self._inputs.append(new_inputs)
        else:
            self._coadd.replace_folders(rebuilt_coadd)
            self._inputs.replace_folders(inputs.table)
        return new_warps.rows
