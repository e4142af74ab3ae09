"""Single-exposure characterization jobs: PSF modelling and cosmic-ray repair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, median

from lumatile.model import EXPOSURE
from lumatile.operators.sky import cosmic_rays, empirical_psf
from lumatile.operators.sky.exposures import get_latest_exposures, get_valid_exposures
from lumatile.operators.sky.model_matching import TargetBlur, match_to_model
from lumatile.operators.sky.point_sources import PointSourceFitConfig, fit_point_sources
from lumatile.operators.sky.psf import select_stars
from lumatile.operators.staging import checkpoint, scratch_table
from lumatile.sources.store import bucketed_by, save
from lumatile.sources.tables import table_path

HOLD_OUT_EVERY = 4


def build_psf_models(
    uploads: DataFrame,
    output: str,
    training_config: empirical_psf.PsfTrainingConfig = empirical_psf.PsfTrainingConfig(),
    hold_out_every: int = HOLD_OUT_EVERY,
) -> DataFrame:
    """Train each exposure's PSF model on its training stars, and return all stars with their `psf`.

    Writes `psf_models`, which `empirical_psf.evaluate_psf` can evaluate at any position,
    `rejected_exposures` for exposures without a model, and `psf_checks`, which compares each
    model's median misfit on its held-out stars with that of a circular Gaussian.
    """
    _, stars, models = _train_and_store_models(
        get_latest_exposures(uploads), output, training_config, hold_out_every
    )
    star_positions = stars.select(*EXPOSURE, "source_id", "cx", "cy", "held_out")
    return empirical_psf.evaluate_psf(models, star_positions)


def fit_sources(
    uploads: DataFrame,
    output: str,
    training_config: empirical_psf.PsfTrainingConfig = empirical_psf.PsfTrainingConfig(),
    fit_config: PointSourceFitConfig = PointSourceFitConfig(),
) -> DataFrame:
    """Fit every source with its exposure's PSF model and classify it as star, galaxy or cosmic ray.

    Writes the same tables as `build_psf_models`, plus `point_sources`, which is returned.
    """
    sources, _, models = _train_and_store_models(
        get_latest_exposures(uploads), output, training_config, HOLD_OUT_EVERY
    )
    fitted_df = fit_point_sources(sources, models, fit_config)
    return save(fitted_df, f"{output}/point_sources", bucketed_by(*EXPOSURE))


def match_exposure_psfs(
    uploads: DataFrame,
    output: str,
    target: TargetBlur = TargetBlur(),
    training_config: empirical_psf.PsfTrainingConfig = empirical_psf.PsfTrainingConfig(),
) -> DataFrame:
    """Match each exposure's PSF to the target, and return the successfully matched exposures.

    They are written to `rich_exposures.parquet`, so the output location can be the input of a band
    survey. Also writes the same tables as `build_psf_models`, plus `match_report` with each valid
    exposure's `match_error`, and a `reason` if it was rejected.
    """
    exposures = get_latest_exposures(uploads)
    *_, models = _train_and_store_models(
        exposures, output, training_config, HOLD_OUT_EVERY
    )
    valid_df = exposures.where("reason IS NULL")
    results_df = scratch_table(match_to_model(valid_df, models, target), "matched")
    save(
        results_df.select(*EXPOSURE, "match_error", "reason"), f"{output}/match_report"
    )
    matched_df = results_df.where("reason IS NULL").drop("match_error", "reason")
    return save(matched_df, table_path(output, "rich_exposures"))


def repair_exposures(
    uploads: DataFrame,
    output: str,
    detector: cosmic_rays.HitFinder = cosmic_rays.HitFinder(),
) -> DataFrame:
    """Remove cosmic rays from the valid exposures, and return the detected hits.

    The repaired exposures are written to `ccd_exposures.parquet`, so the output location can be
    the input of any sky job.
    """
    repaired_df = cosmic_rays.repair_cosmic_rays(get_valid_exposures(uploads), detector)
    return cosmic_rays.explode_hits(
        save(repaired_df, table_path(output, "ccd_exposures"))
    )


def _train_and_store_models(
    exposures: DataFrame,
    output: str,
    training_config: empirical_psf.PsfTrainingConfig,
    hold_out_every: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Train, validate and save PSF models. Return the source stamps, star stamps and models."""
    sources = checkpoint(empirical_psf.extract_source_stamps(exposures))
    stars = checkpoint(
        empirical_psf.mark_holdout_stars(select_stars(sources), hold_out_every)
    )
    trained_models = empirical_psf.train_psf_models(
        stars.where("NOT held_out"), training_config
    )
    models = save(trained_models, f"{output}/psf_models", bucketed_by(*EXPOSURE))

    reason = coalesce(F.max("reason"), lit("too_few_stars")).alias("reason")
    rejected_df = (
        sources.groupBy(*EXPOSURE).agg(reason).join(models, EXPOSURE, "left_anti")
    )
    save(rejected_df, f"{output}/rejected_exposures")

    misfits_df = empirical_psf.compute_star_misfits(
        empirical_psf.evaluate_psf(models, stars.where("held_out"))
    )
    medians = (median(name).alias(name) for name in ("misfit", "gaussian_misfit"))
    checks_df = misfits_df.groupBy(*EXPOSURE).agg(
        count("*").alias("n_held_out"), *medians
    )
    save(checks_df, f"{output}/psf_checks")
    return sources, stars, models
