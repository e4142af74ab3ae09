"""Queries on archived warps: statistics across visits, coadds and source detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lumatile.model import PATCH, PATCH_PIXEL_KEYS
from lumatile.operators.cells import reduce_axis
from lumatile.operators.clipping import sigma_clip
from lumatile.operators.sky import coadd, detection, psf, sketches, transients
from lumatile.operators.sky.deblending import deblend
from lumatile.operators.sky.flux_sharing import apportion_flux
from lumatile.operators.sky.patches import stitch_patches
from lumatile.operators.sky.photometry import compute_light_curves
from lumatile.operators.staging import StagedTable
from lumatile.plans import coadds
from lumatile.queries.inputs import SKY_MAP, read_warps
from lumatile.session import new_work_folder
from lumatile.sources.store import clustered_by_patch, save
from lumatile.sources.tables import read_table

DISPLAY_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def pixel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min, max and sum of each patch pixel across visits."""
    return reduce_axis(read_table(spark, data_dir, "warp_pixels"), PATCH_PIXEL_KEYS)


def mask_plane_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flagged pixels and visits per patch and mask plane."""
    return coadd.count_mask_planes(read_table(spark, data_dir, "warp_pixels"))


def approx_patch_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate flux quantiles per patch, for display ranges and noise checks."""
    return sketches.patch_quantiles(
        read_table(spark, data_dir, "warp_pixels"), DISPLAY_QUANTILES
    )


def approx_sky_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the nightly and cumulative sky area observed."""
    return sketches.estimate_sky_coverage(*read_warps(spark, data_dir), SKY_MAP)


def sigma_clip_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples rejected by two-pass sigma clipping, with the statistics used."""
    samples = coadd.select_finite_samples(read_table(spark, data_dir, "warp_pixels"))
    rejects = sigma_clip(
        samples, PATCH_PIXEL_KEYS, "v", coadds.TWO_PASS_CLIP_RULE
    ).rejects()
    stats_exprs = ["pass_no", "mean AS mean_v", "deviation AS stdev_v"]
    return rejects.selectExpr("visit", *PATCH_PIXEL_KEYS, "v", *stats_exprs)


def clipped_coadd_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each pixel's samples from the CSV dumps after two-pass sigma clipping."""
    lines = read_table(spark, data_dir, "stack_lines")
    output_dir = new_work_folder(spark, "coadd")
    return coadds.clipped_coadd_from_csv(spark, lines, output_dir).drop("n_samples")


def clipped_coadd_from_warps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each sky pixel across visits after two-pass sigma clipping."""
    pixels = read_table(spark, data_dir, "warp_pixels")
    return coadds.clipped_coadd_from_warps(
        pixels, SKY_MAP, new_work_folder(spark, "coadd")
    )


def converged_coadd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each patch pixel across visits after sigma clipping to convergence."""
    pixels = read_table(spark, data_dir, "warp_pixels")
    return coadds.build_sigma_clipped_coadd(
        pixels, SKY_MAP, new_work_folder(spark, "coadd")
    )


def visit_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each warp's stacking weight as the inverse of its clipped mean variance."""
    return coadd.compute_visit_weights(read_table(spark, data_dir, "warp_pixels"))


def weighted_coadd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coadd each patch as the weighted mean of its visits, scaled to a common zero point."""
    return coadds.build_weighted_coadd(
        *read_warps(spark, data_dir), SKY_MAP, new_work_folder(spark, "coadd")
    )


def coadd_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coadd pixel's mask, flagging significant saturation and missing data."""
    pixels, headers = read_warps(spark, data_dir)
    return coadd.compute_coadd_masks(
        pixels, coadd.select_contributing_warps(pixels, headers)
    )


def coadd_psf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PSF kernel of each coadded patch from the seeing of its visits."""
    warps = coadd.select_contributing_warps(*read_warps(spark, data_dir))
    return psf.coadd_psf(warps.table).withColumnRenamed("n_inputs", "n_visits")


def detect_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coadd pixels above the detection threshold, labeled with their source ID."""
    return _detect_coadd_footprints(spark, data_dir).select(
        "grid_x", "grid_y", "source_id", "snr"
    )


def measure_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each source's area, flux, centroid and shape, and save them clustered by patch."""
    sources = detection.measure_sky_sources(
        _detect_coadd_footprints(spark, data_dir), SKY_MAP
    )
    return save(sources, new_work_folder(spark, "sources"), clustered_by_patch(SKY_MAP))


def coadd_psf_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sources using each patch's PSF, and save them with PSF fluxes, clustered by patch."""
    pixels, headers = read_warps(spark, data_dir)
    warps = coadd.select_contributing_warps(pixels, headers)
    coadd_pixels = _build_stitched_coadd(pixels, warps)
    config = detection.DetectionConfig(radius=psf.KERNEL_RADIUS)
    kernels = psf.coadd_psf(warps.table)
    footprints = detection.detect_footprints(
        coadd_pixels, SKY_MAP, config, kernels=kernels
    )
    sources = detection.measure_sky_sources(footprints, SKY_MAP)
    return save(sources, new_work_folder(spark, "sources"), clustered_by_patch(SKY_MAP))


def source_light_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flux of each coadd source per visit, with the observation time."""
    pixels, headers = read_warps(spark, data_dir)
    warps = coadd.select_contributing_warps(pixels, headers)
    footprints = detection.detect_footprints(
        _build_stitched_coadd(pixels, warps), SKY_MAP
    )
    epoch_micros = expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', observed_at)"
    )
    curves = compute_light_curves(footprints, pixels, warps, SKY_MAP).withColumn(
        "observed_at", epoch_micros
    )
    return curves.withColumnRenamed("observed_at", "observed_us")


def deblend_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deblend each source into one child per peak."""
    return deblend(_detect_coadd_footprints(spark, data_dir), SKY_MAP)


def deblend_shared_flux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion each source's flux among its peaks, so faint companions are measured separately."""
    pixels, headers = read_warps(spark, data_dir)
    warps = coadd.select_contributing_warps(pixels, headers)
    footprints = detection.detect_footprints(
        _build_stitched_coadd(pixels, warps), SKY_MAP
    )
    return apportion_flux(footprints, psf.coadd_psf(warps.table), SKY_MAP)


def difference_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract a PSF-matched coadd of the other visits from each visit."""
    output_dir = new_work_folder(spark, "differences")
    return coadds.subtract_templates(*read_warps(spark, data_dir), SKY_MAP, output_dir)


def transient_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and measure sources in each difference image, and identify common artefacts."""
    output_dir = new_work_folder(spark, "transients")
    return coadds.find_transients(*read_warps(spark, data_dir), SKY_MAP, output_dir)


def variable_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group real transient detections by position, with their count, times and amplitude."""
    return transients.variable_objects(transient_candidates(spark, data_dir), SKY_MAP)


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sources in each known patch, returning 0 for patches with none."""
    pixels, headers = read_warps(spark, data_dir)
    sources = detection.measure_sky_sources(
        _detect_coadd_footprints(spark, data_dir), SKY_MAP
    )
    return detection.count_sources(
        sources, pixels.select(*PATCH).union(headers.select(*PATCH))
    )


def _detect_coadd_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    pixels, headers = read_warps(spark, data_dir)
    warps = coadd.select_contributing_warps(pixels, headers)
    return detection.detect_footprints(_build_stitched_coadd(pixels, warps), SKY_MAP)


def _build_stitched_coadd(pixels: DataFrame, warps: StagedTable) -> DataFrame:
    return stitch_patches(coadd.compute_weighted_coadd(pixels, warps), SKY_MAP)
