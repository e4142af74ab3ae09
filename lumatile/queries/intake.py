"""Ingestion and inventory queries for uploads, gradient files and archive listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lumatile.model import EXPOSURE
from lumatile.operators.sky.exposures import build_exposure_catalog
from lumatile.operators.staging import checkpoint, broadcast_if_small
from lumatile.plans import loading
from lumatile.plans.uploads import EXPOSURE_SPEC, VOLUME_SPEC, UploadStore
from lumatile.session import new_work_folder
from lumatile.sources.tables import read_table

N_TRIAL_VISITS = 8


def volume_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the MRI uploads into a store of current volumes and return each upload's status."""
    store = UploadStore(spark, new_work_folder(spark, "volumes"), VOLUME_SPEC)
    store.load(read_table(spark, data_dir, "dwi_volumes"))
    return store.statuses()


def exposure_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sensor uploads into a store of current exposures and return each upload's status."""
    store = UploadStore(spark, new_work_folder(spark, "exposures"), EXPOSURE_SPEC)
    store.load(read_table(spark, data_dir, "ccd_exposures"))
    return store.statuses()


def gradient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each volume's b-value and direction. Invalid subjects are recorded with a reason."""
    files = read_table(spark, data_dir, "gradient_files")
    return loading.load_gradients(files, new_work_folder(spark, "gradients"))


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file in the MRI and sky archives with its size and metadata parsed from its path."""
    archives = (
        read_table(spark, data_dir, name) for name in ("scan_files", "fits_files")
    )
    return loading.build_file_inventory(spark, *archives)


def first_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the exposures for a trial run: CCDs 1-60 of the first eight g-band visits."""
    catalog = build_exposure_catalog(
        read_table(spark, data_dir, "ccd_exposures"), "band"
    )
    candidates = checkpoint(
        catalog.where("ccd BETWEEN 1 AND 60 AND trim(band) IN ('g', 'G')")
    )
    trial_visits = (
        candidates.select("visit").distinct().orderBy("visit").limit(N_TRIAL_VISITS)
    )
    ranked_visits = trial_visits.withColumn(
        "visit_no", expr("row_number() OVER (ORDER BY visit)")
    )
    trial_exposures = candidates.join(
        broadcast_if_small(ranked_visits, N_TRIAL_VISITS), "visit"
    )
    return trial_exposures.select(*EXPOSURE, "upload_id", "visit_no")
