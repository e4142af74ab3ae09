"""CLI entry point: run `python -m lumatile <job> <input> <output>`, or spark-submit this file."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from lumatile.model import FULL_PATCHES, SkyMap
from lumatile.operators.mri.gradients import build_gradient_table
from lumatile.operators.mri.volumes import load_valid_volumes
from lumatile.operators.sky.cosmic_rays import HitFinder
from lumatile.operators.sky.defects import compute_column_health
from lumatile.operators.sky.exposures import get_valid_exposures
from lumatile.operators.sky.model_matching import TargetBlur
from lumatile.operators.sky.sky_matching import match_sky_levels
from lumatile.operators.sky.transients import variable_objects
from lumatile.operators.sky.warping import INTERPOLATION_KERNELS, warp
from lumatile.plans import (
    characterization,
    coadds,
    diffusion,
    diffusion_files,
    exports,
    loading,
    sky,
    sql_study,
    sql_survey,
)
from lumatile.plans.survey import SurveyStore
from lumatile.plans.uploads import EXPOSURE_SPEC, VOLUME_SPEC, UploadStore
from lumatile.session import get_session
from lumatile.sources.fits_archive import open_exposures
from lumatile.sources.store import save
from lumatile.sources.tables import read_table
from lumatile.sources.warehouse import Warehouse
from lumatile.streaming import calibration, feeds

OPTIONS = {
    "--subjects": {"type": int, "help": "use only the first so many subjects"},
    "--visits": {"type": int, "help": "use only the first so many visits"},
    "--patch-size": {
        "type": int,
        "default": FULL_PATCHES.patch_size,
        "help": "without borders",
    },
    "--border": {
        "type": int,
        "default": FULL_PATCHES.border,
        "help": "of a patch, in pixels",
    },
    "--kernel": {
        "choices": list(INTERPOLATION_KERNELS),
        "default": "bilinear",
        "help": "for resampling",
    },
    "--psf-target": {
        "type": float,
        "help": "first blur all exposures to this width in pixels",
    },
    "--sigma": {
        "type": float,
        "default": TargetBlur.sigma,
        "help": "the blur's width in pixels",
    },
    "--no-deblend": {
        "action": "store_true",
        "help": "leave sources with several peaks whole",
    },
    "--from-files": {
        "action": "store_true",
        "help": "read a folder holding sky/<visit>/ instead",
    },
    "--from-store": {
        "action": "store_true",
        "help": "read a store of ingest-exposures instead",
    },
    "--thorough": {
        "action": "store_true",
        "help": "verify even the files that look untouched",
    },
    "--passes": {
        "type": int,
        "default": HitFinder.passes,
        "help": "more follow longer tracks",
    },
    "--once": {
        "action": "store_true",
        "help": "stop when all files that are there are done",
    },
}
SKY_MAP_OPTIONS = ("--patch-size", "--border")
SKY_SETTINGS_OPTIONS = (*SKY_MAP_OPTIONS, "--kernel", "--psf-target")
SKY_JOB_OPTIONS = (*SKY_SETTINGS_OPTIONS, "--visits")

Arguments = argparse.Namespace
JOBS: dict[str, tuple[Callable[[SparkSession, Arguments], None], Sequence[str]]] = {}


def job(*options: str):
    def register(func):
        JOBS[func.__name__.replace("_", "-")] = func, options
        return func

    return register


@job("--subjects")
def diffusion_maps(spark: SparkSession, args: Arguments) -> None:
    """Build mask, denoised, FA and MD images from a folder containing dmri/<subject>/."""
    diffusion_files.build_maps_from_files(spark, args.input, args.output, args.subjects)


@job("--subjects")
def diffusion_tensors(spark: SparkSession, args: Arguments) -> None:
    """Compute masks and fit tensors from the dwi_volumes and gradient_files tables."""
    tables = _read_tables(spark, args, "dwi_volumes", "gradient_files")
    diffusion.fit_tensors_from_volumes(*tables, args.output, args.subjects)


@job()
def brain_masks(spark: SparkSession, args: Arguments) -> None:
    """Compute missing or stale brain masks from the dwi_volumes and gradient_files tables."""
    uploads, gradient_files = _read_tables(spark, args, "dwi_volumes", "gradient_files")
    diffusion.update_brain_masks(
        load_valid_volumes(uploads), build_gradient_table(gradient_files), args.output
    )


@job()
def fibre_tracts(spark: SparkSession, args: Arguments) -> None:
    """Run tractography over all white matter from the dwi_volumes and gradient_files tables."""
    diffusion.store_tracts(
        *_read_tables(spark, args, "dwi_volumes", "gradient_files"), args.output
    )


@job()
def block_fits(spark: SparkSession, args: Arguments) -> None:
    """Load the dwi_volumes and gradient_files tables into a warehouse and fit blocks with SQL."""
    warehouse = Warehouse(spark, args.output)
    sql_study.store_study(
        warehouse, *_read_tables(spark, args, "dwi_volumes", "gradient_files")
    )
    sql_study.fit_blocks(warehouse)


@job(*SKY_JOB_OPTIONS)
def sky_from_files(spark: SparkSession, args: Arguments) -> None:
    """Calibrate, warp, coadd and detect sources from a folder containing sky/<visit>/."""
    sky.build_catalog_from_files(
        spark, args.input, args.output, _build_sky_settings(args), args.visits
    )


@job(*SKY_JOB_OPTIONS)
def sky_from_tables(spark: SparkSession, args: Arguments) -> None:
    """Build calibrated exposures, the patch list and sources from the ccd_exposures table."""
    (uploads,) = _read_tables(spark, args, "ccd_exposures")
    sky.build_catalog_from_tables(
        uploads, args.output, _build_sky_settings(args), args.visits
    )


@job(*SKY_MAP_OPTIONS, "--kernel")
def sky_by_sql(spark: SparkSession, args: Arguments) -> None:
    """Run the survey in SQL on the ccd_exposures table, writing one warehouse table per stage."""
    settings = sky.Settings(_build_sky_map(args), kernel=args.kernel)
    (uploads,) = _read_tables(spark, args, "ccd_exposures")
    sql_survey.run_survey(Warehouse(spark, args.output), uploads, settings)


@job(*SKY_JOB_OPTIONS)
def sky_by_band(spark: SparkSession, args: Arguments) -> None:
    """Build per-band mosaics and coadd images from the rich_exposures table."""
    (uploads,) = _read_tables(spark, args, "rich_exposures")
    sky.build_coadds_by_band(
        uploads, args.output, _build_sky_settings(args), args.visits
    )


@job(*SKY_SETTINGS_OPTIONS, "--from-files")
def band_catalog(spark: SparkSession, args: Arguments) -> None:
    """Build per-band images and a multiband source catalog from the rich_exposures table."""
    source = (
        args.input
        if args.from_files
        else read_table(spark, args.input, "rich_exposures")
    )
    sky.build_multiband_catalog(spark, source, args.output, _build_sky_settings(args))


@job(*SKY_SETTINGS_OPTIONS)
def source_blurs(spark: SparkSession, args: Arguments) -> None:
    """Compute each coadd's input sensors and per-source PSFs from the ccd_exposures table."""
    sky.compute_source_psfs(
        *_read_tables(spark, args, "ccd_exposures"),
        args.output,
        _build_sky_settings(args),
    )


@job(*SKY_SETTINGS_OPTIONS, "--from-store", "--thorough")
def resume_sky(spark: SparkSession, args: Arguments) -> None:
    """Run every survey stage on the ccd_exposures table, reusing up-to-date results."""
    if args.from_store:
        uploads = UploadStore(spark, args.input, EXPOSURE_SPEC).as_input()
    else:
        (uploads,) = _read_tables(spark, args, "ccd_exposures")
    SurveyStore(spark, args.output, _build_sky_settings(args), args.thorough).run(
        uploads
    )


@job()
def blur_models(spark: SparkSession, args: Arguments) -> None:
    """Fit a PSF model to the stars of each exposure in the rich_exposures table."""
    characterization.build_psf_models(
        *_read_tables(spark, args, "rich_exposures"), args.output
    )


@job()
def psf_photometry(spark: SparkSession, args: Arguments) -> None:
    """Fit source fluxes and identify stars in the rich_exposures table."""
    characterization.fit_sources(
        *_read_tables(spark, args, "rich_exposures"), args.output
    )


@job("--sigma")
def match_blurs(spark: SparkSession, args: Arguments) -> None:
    """Write a copy of the rich_exposures table with all exposures matched to one circular PSF."""
    (uploads,) = _read_tables(spark, args, "rich_exposures")
    characterization.match_exposure_psfs(uploads, args.output, TargetBlur(args.sigma))


@job("--passes")
def repair_hits(spark: SparkSession, args: Arguments) -> None:
    """Write a copy of the ccd_exposures table with cosmic ray hits repaired."""
    (uploads,) = _read_tables(spark, args, "ccd_exposures")
    characterization.repair_exposures(
        uploads, args.output, HitFinder(passes=args.passes)
    )


@job(*SKY_MAP_OPTIONS)
def match_sky(spark: SparkSession, args: Arguments) -> None:
    """Compute sky offsets that match overlapping exposures in the ccd_exposures table."""
    exposures = get_valid_exposures(*_read_tables(spark, args, "ccd_exposures"))
    sky_map = _build_sky_map(args)
    save(
        match_sky_levels(warp(exposures, sky_map), sky_map),
        f"{args.output}/sky_offsets",
    )


@job(*SKY_MAP_OPTIONS, "--kernel")
def level_coadd(spark: SparkSession, args: Arguments) -> None:
    """Build a sky-matched coadd that preserves extended emission from the ccd_exposures table."""
    settings = sky.Settings(_build_sky_map(args), kernel=args.kernel)
    sky.build_sky_matched_coadd(
        *_read_tables(spark, args, "ccd_exposures"), args.output, settings
    )


@job(*SKY_MAP_OPTIONS)
def difference_images(spark: SparkSession, args: Arguments) -> None:
    """Build per-visit difference images from the warp_pixels and warp_headers tables."""
    tables = _read_tables(spark, args, "warp_pixels", "warp_headers")
    coadds.subtract_templates(*tables, _build_sky_map(args), args.output)


@job(*SKY_MAP_OPTIONS)
def transients(spark: SparkSession, args: Arguments) -> None:
    """Find vetted transients and variable objects in the warp_pixels and warp_headers tables."""
    tables = _read_tables(spark, args, "warp_pixels", "warp_headers")
    sky_map = _build_sky_map(args)
    events = coadds.find_transients(*tables, sky_map, args.output)
    save(variable_objects(events, sky_map), f"{args.output}/variable_objects")


@job("--no-deblend")
def calibrate(spark: SparkSession, args: Arguments) -> None:
    """Build calibrated exposures and their source catalogs from the ccd_exposures table."""
    (uploads,) = _read_tables(spark, args, "ccd_exposures")
    sky.catalog_exposures(
        uploads, args.output, sky.Settings(deblend=not args.no_deblend)
    )


@job()
def export_nifti(spark: SparkSession, args: Arguments) -> None:
    """Export the dwi_volumes table as one 4-D NIfTI file per subject."""
    exports.export_scans(*_read_tables(spark, args, "dwi_volumes"), args.output)


@job()
def clipped_coadd_from_csv(spark: SparkSession, args: Arguments) -> None:
    """Compute each pixel's outlier-clipped sum from a folder of x,y,t,v CSV files."""
    coadds.clipped_coadd_from_csv(spark, args.input, args.output)


@job(*SKY_MAP_OPTIONS)
def clipped_coadd_from_warps(spark: SparkSession, args: Arguments) -> None:
    """Compute each sky pixel's outlier-clipped sum from the warp_pixels table."""
    (pixels,) = _read_tables(spark, args, "warp_pixels")
    coadds.clipped_coadd_from_warps(pixels, _build_sky_map(args), args.output)


@job()
def refresh_coadds(spark: SparkSession, args: Arguments) -> None:
    """Rebuild stale weighted coadds from the warp_pixels and warp_headers tables."""
    store = coadds.CoaddStore(spark, args.output)
    store.refresh(*_read_tables(spark, args, "warp_pixels", "warp_headers"))


@job()
def ingest_volumes(spark: SparkSession, args: Arguments) -> None:
    """Upsert an incoming dwi_volumes table into a store of current volumes."""
    UploadStore(spark, args.output, VOLUME_SPEC).load(
        *_read_tables(spark, args, "dwi_volumes")
    )


@job()
def ingest_exposures(spark: SparkSession, args: Arguments) -> None:
    """Upsert an incoming ccd_exposures table into a store of current exposures."""
    UploadStore(spark, args.output, EXPOSURE_SPEC).load(
        *_read_tables(spark, args, "ccd_exposures")
    )


@job()
def ingest_fits(spark: SparkSession, args: Arguments) -> None:
    """Decode and catalog a folder of FITS exposures."""
    loading.ingest_fits(spark, args.input, args.output)
    loading.catalog_fits(spark, args.input, args.output)


@job()
def dead_columns(spark: SparkSession, args: Arguments) -> None:
    """Report how often and when each sensor column was dead, from a folder with sky/<visit>/."""
    save(
        compute_column_health(open_exposures(spark, args.input)),
        f"{args.output}/sensor_columns",
    )


@job()
def ingest_nifti(spark: SparkSession, args: Arguments) -> None:
    """Decode and catalog a folder of NIfTI files."""
    loading.ingest_nifti(spark, args.input, args.output)
    loading.catalog_nifti(spark, args.input, args.output)


@job("--once")
def watch_fits(spark: SparkSession, args: Arguments) -> None:
    """Subtract the sky background from FITS exposures as they arrive in a folder."""
    writer = calibration.calibrate_files(
        feeds.read_file_stream(spark, args.input), args.output
    )
    if args.once:
        feeds.run_until_caught_up(writer)
    else:
        writer.start().awaitTermination()


def _read_tables(spark: SparkSession, args: Arguments, *names: str):
    return [read_table(spark, args.input, name) for name in names]


def _build_sky_map(args: Arguments) -> SkyMap:
    return SkyMap(patch_size=args.patch_size, border=args.border)


def _build_sky_settings(args: Arguments) -> sky.Settings:
    return sky.Settings(
        _build_sky_map(args), kernel=args.kernel, psf_target=args.psf_target
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "lumatile", description="Scientific image jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, (func, options) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__
        )
        subparser.add_argument("input", help="the folder of files or of tables to read")
        subparser.add_argument(
            "output", help="the location that results are written under"
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("lumatile").setLevel(logging.INFO)
    JOBS[args.job][0](get_session(f"lumatile {args.job}"), args)


if __name__ == "__main__":
    main()
