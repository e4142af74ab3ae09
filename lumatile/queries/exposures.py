"""Queries on individual exposures: pixel data, calibration and warping onto the sky map."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lumatile.functions import wcs
from lumatile.functions.pixels import is_clean
from lumatile.model import EXPOSURE, FULL_PATCHES, PATCH, PATCH_PIXEL_KEYS, WARP_KEYS
from lumatile.operators.arrow import GEOMETRY_COLUMNS
from lumatile.operators.sky import (
    background,
    calibration,
    patches,
    psf,
    sky_matching,
    warping,
)
from lumatile.operators.sky.exposures import (
    SIZE_COLUMNS,
    get_latest_exposures,
    build_exposure_catalog,
    exposures_to_cells,
    get_valid_exposures,
    summarize_exposures,
)
from lumatile.operators.sky.mosaics import mosaic, provenance
from lumatile.operators.staging import stage
from lumatile.plans import characterization, sky
from lumatile.queries.inputs import SKY_MAP, read_exposures
from lumatile.session import new_work_folder
from lumatile.sources.planes import decode_planes, assemble_exposure_tiles
from lumatile.sources.store import clustered_by_patch, save
from lumatile.sources.tables import read_table

PIXEL_COLUMNS = ["x", "y", "v", "variance", "mask"]
SOURCE_COLUMNS = ["source_id", *PATCH, "area", "flux", "flux_err", "peak", "cx", "cy"]


def clean_pixel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean pixels of all valid exposures, with their signal-to-noise ratio."""
    pixels = exposures_to_cells(read_exposures(spark, data_dir)).where(is_clean())
    return pixels.selectExpr("*", "v / sqrt(variance) AS snr")


def image_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and statistics per valid exposure to spot empty, dead or anomalous sensors."""
    return summarize_exposures(read_exposures(spark, data_dir))


def subtract_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pixel's smooth sky background and its background-subtracted value."""
    exposures = read_exposures(spark, data_dir)
    subtracted = background.subtract_background(exposures, keep_background=True)
    return exposures_to_cells(
        subtracted.where("reason IS NULL"), background="background", v="image"
    )


def exposure_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the sources in each exposure and measure them in its pixel coordinates."""
    return calibration.exposure_sources(read_exposures(spark, data_dir)).drop(
        *SIZE_COLUMNS
    )


def calibrate_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each exposure's calibration status, sky level, source count and PSF width."""
    return _build_calibration_report(
        get_latest_exposures(read_table(spark, data_dir, "ccd_exposures"))
    )


def calibration_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deblend each exposure's sources into one child per peak and estimate the PSF from them."""
    uploads = read_table(spark, data_dir, "ccd_exposures")
    return sky.catalog_exposures(uploads, new_work_folder(spark, "calibration"))


def calibrate_dumped_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calibration report for exposures delivered as separate, headerless planes."""
    dumps = read_table(spark, data_dir, "plane_dumps")
    return _build_calibration_report(
        assemble_exposure_tiles(decode_planes(dumps), None).drop(*GEOMETRY_COLUMNS)
    )


def psf_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a spatially varying PSF width to each valid exposure and report the fit errors.

    The model is null for an exposure with no usable stars.
    """
    return _fit_psf_models(read_exposures(spark, data_dir))


def star_field_psf_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the `psf_model_fit` models to the star-rich fields, where slopes are well constrained."""
    return _fit_psf_models(
        get_valid_exposures(read_table(spark, data_dir, "rich_exposures"))
    )


def empirical_psf_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a 9 x 9 image of each star in the star-rich fields from its exposure's empirical PSF.

    Uses the same stars as `star_field_psf_models`. Every fourth star is held out of the fit, and an
    exposure is modelled if at least five training stars remain.
    """
    uploads = read_table(spark, data_dir, "rich_exposures")
    kernel_size = 2 * psf.KERNEL_RADIUS + 1
    stars = characterization.build_psf_models(
        uploads, new_work_folder(spark, "blur-models")
    )
    offsets = [
        f"int(i {op} {kernel_size} - {kernel_size // 2}) AS d{axis}"
        for axis, op in zip("xy", ("%", "div"))
    ]
    pixels = stars.selectExpr("*", "posexplode(psf) AS (i, psf_v)")
    return pixels.selectExpr(*EXPOSURE, "source_id", *offsets, "held_out", "psf_v")


def psf_photometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the empirical PSF to each source in the star-rich fields and flag the stars."""
    uploads = read_table(spark, data_dir, "rich_exposures")
    return characterization.fit_sources(uploads, new_work_folder(spark, "photometry"))


def match_model_psf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the star-rich fields' empirical PSFs to a Gaussian of width 2; return valid pixels."""
    uploads = read_table(spark, data_dir, "rich_exposures")
    matched = characterization.match_exposure_psfs(
        uploads, new_work_folder(spark, "matched")
    )
    return exposures_to_cells(matched).where("v IS NOT NULL")


def repair_cosmic_rays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cosmic ray hits in each valid exposure, with values before and after repair."""
    uploads = read_table(spark, data_dir, "ccd_exposures")
    return characterization.repair_exposures(
        uploads, new_work_folder(spark, "repaired")
    )


def match_psf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid pixels of each exposure, PSF-matched to a common width of 1.5 pixels."""
    matched = psf.match_psf(read_exposures(spark, data_dir), target=1.5)
    return exposures_to_cells(matched, v="image", variance="variance").where(
        "v IS NOT NULL"
    )


def pixel_to_sky(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sky coordinates and containing patch of each exposure pixel."""
    pixels = exposures_to_cells(read_exposures(spark, data_dir), "wcs", v="image")
    wcs_args = col("x"), col("y"), col("wcs")
    coord_names = ["ra_deg", "dec_deg", "grid_x", "grid_y"]
    coord_columns = *wcs.pixel_to_sky(*wcs_args), *wcs.pixel_to_grid(*wcs_args, SKY_MAP)
    projected = pixels.withColumns(dict(zip(coord_names, coord_columns, strict=True)))
    px, py = wcs.find_patch(col("grid_x"), col("grid_y"), SKY_MAP)
    return projected.select(
        *EXPOSURE, "x", "y", "ra_deg", "dec_deg", px.alias("px"), py.alias("py")
    )


def sky_patch_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the full-size patches of the sky map, with the number of exposures centred in each."""
    counts = patches.count_exposures(
        _read_exposure_geometry(spark, data_dir), FULL_PATCHES
    )
    sky_patches = patches.build_sky_patches(spark, FULL_PATCHES).join(
        stage(counts).side(), PATCH, "left"
    )
    return sky_patches.fillna(0, ["n_exposures"])


def assign_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the list of patches that each valid exposure may overlap."""
    patch_list = patches.assign_patches(
        _read_exposure_geometry(spark, data_dir), SKY_MAP
    )
    return save(patch_list, new_work_folder(spark, "patch-list"))


def reuse_patch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the first visit's patch list to all visits of its pointing and report mismatches."""
    return patches.reuse_patch_list(
        _read_exposure_geometry(spark, data_dir, "pointing"), SKY_MAP
    )


def warp_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each valid exposure bilinearly onto the patches that it overlaps."""
    return _compute_warped_pixels(spark, data_dir, "bilinear")


def warp_lanczos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each valid exposure with a Lanczos kernel, which keeps stars sharp."""
    return _compute_warped_pixels(spark, data_dir, "lanczos")


def match_sky_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exposure's group and the sky offset that matches it to overlapping exposures."""
    return sky_matching.match_sky_levels(
        warping.warp(read_exposures(spark, data_dir), SKY_MAP), SKY_MAP
    )


def level_matched_coadd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coadd pixels with sky levels matched, not subtracted, to keep faint extended light."""
    uploads = read_table(spark, data_dir, "ccd_exposures")
    output_dir = new_work_folder(spark, "levelled")
    coadd = sky.build_sky_matched_coadd(uploads, output_dir, sky.Settings(SKY_MAP))
    pixels = warping.patches_to_cells(coadd, PATCH, n_visits="n_used")
    return pixels.select(*PATCH_PIXEL_KEYS, "n_visits", "v", "variance")


def mosaic_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mosaic each visit's warped sensors per patch on a common zero point and store by patch."""
    mosaics = mosaic(warping.warp(read_exposures(spark, data_dir), SKY_MAP), SKY_MAP)
    stored = save(
        mosaics, new_work_folder(spark, "mosaics"), clustered_by_patch(SKY_MAP)
    )
    pixels = warping.patches_to_cells(stored, [*WARP_KEYS, "flux_mag0"], ccd="winner")
    return pixels.select(
        *WARP_KEYS, "x", "y", "ccd", "v", "variance", "mask", "flux_mag0"
    )


def coadd_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the visits and sensors that contribute to each patch, with pixel counts and weights."""
    exposures = read_exposures(spark, data_dir)
    mosaics = mosaic(warping.warp(exposures, SKY_MAP), SKY_MAP)
    coadd_inputs = provenance(patches.assign_patches(exposures, SKY_MAP), mosaics)
    return save(
        coadd_inputs, new_work_folder(spark, "provenance"), clustered_by_patch(SKY_MAP)
    )


def sky_survey_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the coadd source catalog from uploads: calibrate, warp, coadd and detect."""
    uploads = read_table(spark, data_dir, "ccd_exposures")
    output_dir = new_work_folder(spark, "sky")
    return sky.build_catalog_from_tables(
        uploads, output_dir, sky.Settings(SKY_MAP)
    ).select(*SOURCE_COLUMNS)


def sensor_coadd_psf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coadd PSF at each survey source from the sensors that cover its position."""
    uploads = read_table(spark, data_dir, "ccd_exposures")
    output_dir = new_work_folder(spark, "sky")
    return sky.compute_source_psfs(uploads, output_dir, sky.Settings(SKY_MAP)).drop(
        "grid_x", "grid_y"
    )


def psf_matched_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sources in a PSF-matched coadd, for consistent photometry across the sky.

    Exposures are PSF-matched to 1.5 pixels, then resampled with a Lanczos kernel. The threshold
    and flux_err account for the resulting correlated noise between neighbouring pixels.
    """
    uploads = read_table(spark, data_dir, "ccd_exposures")
    output_dir = new_work_folder(spark, "sky")
    settings = sky.Settings(SKY_MAP, psf_target=1.5, kernel="lanczos")
    return sky.build_catalog_from_tables(uploads, output_dir, settings)


def band_coadds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coadd the star-rich fields by band for colour measurements, returning one row per pixel."""
    uploads = read_table(spark, data_dir, "rich_exposures")
    output_dir = new_work_folder(spark, "bands")
    coadds = sky.build_coadds_by_band(uploads, output_dir, sky.Settings(SKY_MAP))
    pixels = warping.patches_to_cells(coadds, ["band", *PATCH], n_visits="n_used")
    return pixels.select("band", *PATCH_PIXEL_KEYS, "n_visits", "v", "variance", "mask")


def multiband_source_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sources in any band of the star-rich fields and measure them in every band."""
    uploads = read_table(spark, data_dir, "rich_exposures")
    output_dir = new_work_folder(spark, "bands")
    return sky.build_multiband_catalog(
        spark, uploads, output_dir, sky.Settings(SKY_MAP)
    )


def sky_survey_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the coadd source catalog from FITS files, writing the images of every stage."""
    files = read_table(spark, data_dir, "fits_files")
    output_dir = new_work_folder(spark, "sky")
    return sky.build_catalog_from_files(
        spark, files, output_dir, sky.Settings(SKY_MAP)
    ).select(*SOURCE_COLUMNS)


def _fit_psf_models(exposures: DataFrame) -> DataFrame:
    models = psf.fit_psf_model(
        psf.select_stars(calibration.exposure_sources(exposures))
    )
    return (
        exposures.select(*EXPOSURE)
        .join(models, EXPOSURE, "left")
        .fillna(0, ["n_stars"])
    )


def _build_calibration_report(exposures: DataFrame) -> DataFrame:
    output_dir = new_work_folder(exposures.sparkSession, "calibration")
    calibrated, rejected = sky.calibrate(exposures, output_dir)
    tiles = calibrated.unionByName(rejected, allowMissingColumns=True)
    return tiles.where(background.FIRST_TILE_PREDICATE).selectExpr(
        *EXPOSURE,
        "coalesce(reason, 'ok') AS status",
        "sky_level",
        "n_sources",
        "psf_sigma",
    )


def _read_exposure_geometry(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return build_exposure_catalog(
        read_table(spark, data_dir, "ccd_exposures"),
        *SIZE_COLUMNS,
        "wcs",
        *extra_columns,
    )


def _compute_warped_pixels(
    spark: SparkSession, data_dir: str, kernel: str
) -> DataFrame:
    warps = warping.warp(read_exposures(spark, data_dir), SKY_MAP, kernel)
    return warping.patches_to_cells(warps, [*EXPOSURE, *PATCH]).select(
        *EXPOSURE, *PATCH, *PIXEL_COLUMNS
    )
