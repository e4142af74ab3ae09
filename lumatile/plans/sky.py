"""The sky imaging jobs: calibrate exposures, warp them onto patches, coadd and detect sources."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    greatest,
    lit,
    sqrt,
    when,
)

from lumatile.functions.paths import exposure_path, patch_name
from lumatile.functions.pixels import is_positive
from lumatile.model import (
    COADD_ZERO_POINT,
    EXPOSURE,
    FULL_PATCHES,
    PATCH,
    WARP_KEYS,
    SkyMap,
)
from lumatile.operators.image_set import in_first_n_keys
from lumatile.operators.sky import (
    calibration,
    detection,
    psf,
    sensor_psf,
    sky_matching,
    warping,
)
from lumatile.operators.sky.background import BIN_SIZE, FIRST_TILE_PREDICATE
from lumatile.operators.sky.bands import measure_bands
from lumatile.operators.sky.coadd import stack_tiles, zero_point_scale
from lumatile.operators.sky.exposures import (
    PLANE_COLUMNS,
    PixelSource,
    get_latest_exposures,
    header_rejection_reason,
    get_valid_exposures,
    normalize_band,
)
from lumatile.operators.sky.mosaics import mosaic, provenance
from lumatile.operators.sky.patches import assign_patches, patch_wcs
from lumatile.operators.staging import checkpoint, scratch_table, stage
from lumatile.operators.tiles import SQUARE_SIDE
from lumatile.sources import fits
from lumatile.sources.files import load_file_table
from lumatile.sources.fits import FITS_PIXELS
from lumatile.sources.store import Table, clustered_by_patch, bucketed_by, save

# Calibrated tiles overlap enough to be PSF-matched and warped independently, under any settings.
TILE_OVERLAP = psf.KERNEL_RADIUS + max(
    radius for radius, _ in warping.INTERPOLATION_KERNELS.values()
)


@dataclass(frozen=True)
class Settings:
    """Configuration for building a coadd from exposures.

    If `psf_target` is set, exposures are first PSF-matched to that width. This correlates the noise
    of neighbouring pixels, so variance planes hold each pixel's contribution to the variance of a
    sum, which keeps thresholds and flux errors correct. If `deblend` is set, calibration splits
    sources that have multiple peaks.
    """

    sky: SkyMap = FULL_PATCHES
    background_bin: int = BIN_SIZE
    psf_target: float | None = None
    kernel: str = "bilinear"
    zero_point: float = COADD_ZERO_POINT
    detector: detection.DetectionConfig = detection.DetectionConfig()
    tile_side: int = SQUARE_SIDE
    deblend: bool = False


def calibrate(
    exposures: DataFrame, output_dir: str, settings: Settings = Settings()
) -> tuple[DataFrame, DataFrame]:
    """Calibrate exposures and write the `calibrated` table. Invalid inputs must have a `reason`.

    Returns the calibrated exposures, as overlapping tiles, and the rejected ones, which are stored
    under `outcome=rejected` with their `reason`. Each exposure's first tile lists its `sources`.
    """
    calibrated = build_calibrated_tiles(exposures, settings)
    return Table(exposures.sparkSession, f"{output_dir}/calibrated").save_with_rejects(
        calibrated
    )


def catalog_exposures(
    uploads: DataFrame, output_dir: str, settings: Settings = Settings(deblend=True)
) -> DataFrame:
    """Write `calibrated` (including rejects) and `exposure_sources`, and return the latter."""
    calibrated, _ = calibrate(get_latest_exposures(uploads), output_dir, settings)
    return _store_exposure_sources(calibrated, output_dir)


def build_coadds_by_band(
    uploads: DataFrame,
    output_dir: str,
    settings: Settings = Settings(),
    n_visits: int | None = None,
) -> DataFrame:
    """Coadd each band separately, optionally from the first `n_visits`, and return the coadd tiles.

    Writes the tables `calibrated` (including rejects) and `mosaics`, and the files
    `coadds/<band>/<patch>.fits`.
    """
    if n_visits is not None:
        uploads = uploads.where(in_first_n_keys(uploads, "visit", n_visits))
    calibrated, _ = calibrate(
        normalize_band(get_latest_exposures(uploads)), output_dir, settings
    )
    mosaics = save(
        build_mosaic_tiles(calibrated, settings, "band"), f"{output_dir}/mosaics"
    )
    coadds = checkpoint(build_coadd_tiles(mosaics, settings, "band"))
    _write_band_coadds(coadds, output_dir, settings)
    return coadds


def build_sky_matched_coadd(
    uploads: DataFrame, output_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Coadd exposures using sky matching instead of background subtraction.

    Subtracting each exposure's background also removes any emission wider than a bin, such as a
    large galaxy. Sky matching preserves it on top of the mean sky of each group of overlapping
    exposures, without discontinuities at sensor edges. Writes `sky_offsets` and `coadd`, and
    returns the coadd tiles.
    """
    if settings.psf_target is not None:
        raise ValueError(
            "levels are matched without blurring; match the exposures beforehand"
        )
    sky = settings.sky
    zero_point = settings.zero_point
    warps = scratch_table(
        warping.warp(get_valid_exposures(uploads), sky, settings.kernel), "warps"
    )
    offsets = save(
        sky_matching.match_sky_levels(warps, sky, zero_point),
        f"{output_dir}/sky_offsets",
    )
    matched_warps = sky_matching.subtract_offsets(warps, offsets, zero_point)
    stacked = build_coadd_tiles(
        mosaic(matched_warps, sky, settings.tile_side), settings
    )
    return save(stacked, f"{output_dir}/coadd", clustered_by_patch(sky))


def build_multiband_catalog(
    spark: SparkSession,
    source: str | DataFrame,
    output_dir: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build a multiband catalog from an uploads table, or a directory or table of FITS files.

    Writes FITS files with a FILTER keyword under `calibrated`, `warps/<band>` and `coadds/<band>`,
    and the tables `rejected_exposures` and `sources`. Returns `sources`, which has measurements of
    every source in every band.
    """
    if isinstance(source, DataFrame) and "upload_id" in source.columns:
        exposures = get_latest_exposures(source)
        pixel_source = PixelSource()
    else:
        exposures = _read_exposure_metadata(
            fits.filter_exposure_files(load_file_table(spark, source))
        )
        pixel_source = FITS_PIXELS
    calibrated, _ = _write_calibrated(
        normalize_band(exposures), pixel_source, output_dir, settings
    )

    mosaics = checkpoint(build_mosaic_tiles(calibrated, settings, "band"))
    path = concat_ws("/", _safe_band_folder(), exposure_path("visit", patch_name()))
    keywords = {"FILTER": col("band"), "FLUXMAG0": col("flux_mag0")}
    _write_patches(
        mosaics,
        f"{output_dir}/warps",
        ["band", *WARP_KEYS],
        path,
        keywords,
        settings.sky,
    )

    coadds = checkpoint(build_coadd_tiles(mosaics, settings, "band"))
    _write_band_coadds(coadds, output_dir, settings)
    sources = measure_bands(coadds, settings.sky, settings.detector)
    return save(sources, f"{output_dir}/sources", bucketed_by("source_id", "band"))


def compute_source_psfs(
    uploads: DataFrame, output_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """The coadd's blur at the brightest pixel of every source, from its sensors' measured blurs.

    Stores `calibrated` with its rejects, `coadd_sensors`, from which `sensor_psf.kernels_at` gives
    the kernel at any pixel, and `source_blurs`, which is returned.
    """
    sky, (calibrated, _) = settings.sky, calibrate(
        get_latest_exposures(uploads), output_dir, settings
    )
    mosaics = checkpoint(
        mosaic(_warp_calibrated_tiles(calibrated, settings), sky, settings.tile_side)
    )
    exposures = calibrated.where(FIRST_TILE_PREDICATE)
    if settings.psf_target is not None:
        with_seeing = _fill_missing_seeing(exposures, settings)
        kernel_variance = greatest(
            settings.psf_target**2 - col("seeing") ** 2, lit(0.0)
        )
        exposures = with_seeing.withColumn(
            "psf_sigma", sqrt(col("psf_sigma") ** 2 + kernel_variance)
        )
    sensors = sensor_psf.compute_sensor_contributions(mosaics, exposures, sky)
    sensors = save(sensors, f"{output_dir}/coadd_sensors", clustered_by_patch(sky))

    footprints = detection.detect_footprints(
        build_coadd_tiles(mosaics, settings), sky, settings.detector
    )
    peaks = footprints.groupBy("source_id").agg(
        expr(f"{detection.BRIGHTEST_PIXEL_EXPR} AS peak")
    )
    positions = checkpoint(peaks.select("source_id", "peak.grid_x", "peak.grid_y"))
    psf_sizes = sensor_psf.measure_coadd_psf_size(
        sensors, positions, sky, settings.tile_side
    )
    return save(psf_sizes, f"{output_dir}/source_blurs")


def build_catalog_from_tables(
    uploads: DataFrame,
    output_dir: str,
    settings: Settings = Settings(),
    n_visits: int | None = None,
) -> DataFrame:
    """Build the coadd source catalog from uploads, optionally limited to the first `n_visits`.

    Writes `calibrated` (including rejects), `patch_list` and `sources`, and returns `sources`.
    """
    if n_visits is not None:
        uploads = uploads.where(in_first_n_keys(uploads, "visit", n_visits))
    calibrated, _ = calibrate(get_latest_exposures(uploads), output_dir, settings)
    save(
        assign_patches(calibrated.where(FIRST_TILE_PREDICATE), settings.sky),
        f"{output_dir}/patch_list",
    )
    coadd = build_coadd_tiles(build_mosaic_tiles(calibrated, settings), settings)
    return _store_coadd_sources(coadd, output_dir, settings)


def build_catalog_from_files(
    spark: SparkSession,
    source: str | DataFrame,
    output_dir: str,
    settings: Settings = Settings(),
    n_visits: int | None = None,
) -> DataFrame:
    """Build images and a catalog from FITS exposures, optionally limited to the first `n_visits`.

    Writes FITS files under `calibrated`, `warps` and `coadds`, and the tables
    `rejected_exposures`, `exposure_sources`, `coadd_inputs`, `coadd_psf` and `sources`. Returns
    `sources`.
    """
    sky = settings.sky
    files = fits.filter_exposure_files(load_file_table(spark, source))
    if n_visits is not None:
        files = files.where(in_first_n_keys(files, "visit", n_visits))
    calibrated, exposures = _write_calibrated(
        _read_exposure_metadata(files), FITS_PIXELS, output_dir, settings
    )
    _store_exposure_sources(exposures, output_dir)

    mosaics = checkpoint(build_mosaic_tiles(calibrated, settings))
    path = exposure_path("visit", patch_name())
    keywords = {"FLUXMAG0": col("flux_mag0")}
    _write_patches(mosaics, f"{output_dir}/warps", WARP_KEYS, path, keywords, sky)
    _store_coadd_provenance(
        exposures.where("reason IS NULL"), mosaics, output_dir, settings
    )

    coadd = checkpoint(build_coadd_tiles(mosaics, settings))
    path = concat(patch_name(), lit(".fits"))
    keywords = {"FLUXMAG0": lit(settings.zero_point)}
    _write_patches(coadd, f"{output_dir}/coadds", PATCH, path, keywords, sky)
    return _store_coadd_sources(coadd, output_dir, settings)


def build_calibrated_tiles(
    exposures: DataFrame, settings: Settings, pixel_source: PixelSource = PixelSource()
) -> DataFrame:
    """Step 1: subtract the sky background and split exposures into overlapping tiles for warping."""
    calibration_args = settings.detector, settings.background_bin, settings.deblend
    return calibration.calibrate(
        exposures, *calibration_args, pixel_source, TILE_OVERLAP, settings.tile_side
    )


def build_mosaic_tiles(
    calibrated: DataFrame,
    settings: Settings,
    *group_cols: str,
    only: DataFrame | None = None,
) -> DataFrame:
    """Step 2: build a mosaic per visit, patch and `group_cols`, limited to keys in `only` if given."""
    warps = _warp_calibrated_tiles(calibrated, settings, *group_cols)
    if only is not None:
        warps = warps.join(only, WARP_KEYS, "left_semi")
    return mosaic(warps, settings.sky, settings.tile_side, group_cols).drop("winner")


def build_coadd_tiles(
    mosaics: DataFrame, settings: Settings, *group_cols: str
) -> DataFrame:
    """Step 3: scale mosaics to the coadd zero point and compute their weighted mean per patch."""
    scaled = mosaics.withColumn("scale", zero_point_scale(settings.zero_point))
    return stack_tiles(scaled, [*group_cols, *PATCH])


def detect_coadd_sources(coadd: DataFrame, settings: Settings) -> DataFrame:
    """Step 4: detect and measure sources in the coadd to produce the final catalog."""
    footprints = detection.detect_footprints(coadd, settings.sky, settings.detector)
    return detection.measure_sky_sources(footprints, settings.sky)


def _read_exposure_metadata(files: DataFrame) -> DataFrame:
    """Read header metadata from exposure files and set a `reason` on the rejected ones."""
    derived_cols = {
        "reason": coalesce("reason", header_rejection_reason()),
        "observed_at": expr("try_cast(keywords['DATE-OBS'] AS timestamp_ntz)"),
    }
    return fits.read_fits_headers(files).withColumns(derived_cols).drop("keywords")


def _write_calibrated(
    raw_exposures: DataFrame,
    pixel_source: PixelSource,
    output_dir: str,
    settings: Settings,
) -> tuple[DataFrame, DataFrame]:
    """Write calibrated files and rejects. Return the valid tiles and a metadata row per exposure."""
    tiles = checkpoint(build_calibrated_tiles(raw_exposures, settings, pixel_source))
    exposures = checkpoint(tiles.where(FIRST_TILE_PREDICATE).drop(*PLANE_COLUMNS))
    rejected = exposures.where("reason IS NOT NULL").select(*EXPOSURE, "reason")
    save(rejected, f"{output_dir}/rejected_exposures")
    calibrated = tiles.where("reason IS NULL")
    keywords = {"SKYLEVEL": col("sky_level"), "PSFSIGMA": col("psf_sigma")}
    fits.write_exposures(calibrated, f"{output_dir}/calibrated", **keywords)
    return calibrated, exposures


def _warp_calibrated_tiles(
    calibrated: DataFrame, settings: Settings, *passthrough_cols: str
) -> DataFrame:
    if psf_matched := settings.psf_target is not None:
        with_seeing = _fill_missing_seeing(calibrated, settings)
        calibrated = psf.match_psf(with_seeing, settings.psf_target, area_variance=True)
    return warping.warp(
        calibrated,
        settings.sky,
        settings.kernel,
        passthrough_cols,
        area_variance=psf_matched,
    )


def _safe_band_folder() -> Column:
    """Return the band's folder name. Band names come from the data, so unsafe ones are hashed."""
    return expr(r"if(band RLIKE '\\A[a-z0-9]{1,32}\\z', band, 'band-' || md5(band))")


def _write_band_coadds(coadds: DataFrame, output_dir: str, settings: Settings) -> None:
    path = format_string("%s/%s.fits", _safe_band_folder(), patch_name())
    keywords = {"FILTER": col("band"), "FLUXMAG0": lit(settings.zero_point)}
    _write_patches(
        coadds, f"{output_dir}/coadds", ["band", *PATCH], path, keywords, settings.sky
    )


def _fill_missing_seeing(calibrated: DataFrame, settings: Settings) -> DataFrame:
    """Fill missing or invalid `seeing` with the measured star width, falling back to `psf_target`."""
    reported_seeing = when(is_positive("seeing"), col("seeing"))
    star_widths = stage(
        psf.compute_star_widths(
            calibration.build_source_catalog(calibrated.where(reported_seeing.isNull()))
        )
    )
    seeing = coalesce(reported_seeing, "star_sigma", lit(settings.psf_target))
    with_widths = calibrated.drop("sources").join(star_widths.side(), EXPOSURE, "left")
    return with_widths.withColumn("seeing", seeing).drop("star_sigma")


def _store_exposure_sources(calibrated: DataFrame, output_dir: str) -> DataFrame:
    return save(
        calibration.build_source_catalog(calibrated), f"{output_dir}/exposure_sources"
    )


def _store_coadd_sources(
    coadd: DataFrame, output_dir: str, settings: Settings
) -> DataFrame:
    return save(
        detect_coadd_sources(coadd, settings),
        f"{output_dir}/sources",
        clustered_by_patch(settings.sky),
    )


def _store_coadd_provenance(
    exposures: DataFrame, mosaics: DataFrame, output_dir: str, settings: Settings
) -> None:
    """Write each coadd's inputs and PSF. A visit's weight is split among its sensors by area."""
    layout = clustered_by_patch(settings.sky)
    inputs = provenance(assign_patches(exposures, settings.sky), mosaics)
    used_inputs = save(inputs, f"{output_dir}/coadd_inputs", layout).where(
        "n_won > 0 AND weight > 0"
    )
    areas = used_inputs.groupBy(*WARP_KEYS).agg(F.sum("n_won").alias("area"))
    seeing = greatest("seeing", lit(settings.psf_target)).alias("seeing")
    exposure_seeing = _fill_missing_seeing(exposures, settings).select(
        *EXPOSURE, seeing
    )
    sensors = used_inputs.join(areas, WARP_KEYS).join(exposure_seeing, EXPOSURE)
    kernels = psf.coadd_psf(sensors.withColumn("weight", expr("weight * n_won / area")))
    save(kernels, f"{output_dir}/coadd_psf", layout)


def _write_patches(
    tiles: DataFrame,
    output_dir: str,
    keys: list[str],
    path: Column,
    keywords: dict,
    sky: SkyMap,
) -> None:
    with_wcs = tiles.withColumn("wcs", patch_wcs(sky))
    fits.write_fits(with_wcs, output_dir, keys, path, keywords, projection="STG")
