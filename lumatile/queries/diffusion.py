"""Diffusion MRI queries for individual steps and end-to-end pipelines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from lumatile.functions.diffusion import has_principal_direction
from lumatile.model import SUBJECT_KEYS, VOLUME_KEYS, XYZ
from lumatile.operators.cells import matmul
from lumatile.operators.mri import gradients, masking, tensors, tracts
from lumatile.operators.mri.denoise import denoise
from lumatile.operators.mri.tissue import VOXEL_KEYS, cluster_tissues
from lumatile.operators.mri.volumes import floor_signal
from lumatile.operators.staging import checkpoint
from lumatile.operators.tiles import to_cells
from lumatile.plans import diffusion
from lumatile.plans.diffusion_files import build_maps_from_files
from lumatile.plans.tissue import train_tissue_classifier
from lumatile.queries.inputs import read_b0_volumes, read_gradients, read_volumes
from lumatile.session import new_work_folder
from lumatile.sources.store import save
from lumatile.sources.tables import read_table


def select_b0_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the voxels of each subject's b0 (unweighted) volumes, which are renumbered from 0."""
    renumbered = gradients.renumber_volumes(
        read_b0_volumes(spark, data_dir), "b0_no"
    ).load()
    voxels = to_cells(renumbered, [*VOLUME_KEYS, "b0_no"], XYZ, v="data")
    return voxels.select(*SUBJECT_KEYS, "b0_no", *XYZ, "vol", "v")


def mean_b0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's mean b0 image and store it by subject."""
    means = masking.mean_b0(read_b0_volumes(spark, data_dir).load())
    return to_mean_voxels(
        save(means, new_work_folder(spark, "mean-b0"), diffusion.SUBJECT_LAYOUT)
    )


def to_mean_voxels(means: DataFrame) -> DataFrame:
    voxels = to_cells(means, [*SUBJECT_KEYS, "n_images"], XYZ, mean_v="data")
    return voxels.selectExpr(*VOXEL_KEYS, "n_images AS n_b0", "mean_v")


def brain_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's brain mask, with one row per voxel."""
    masks = diffusion.store_brain_masks(
        *_read_raw_tables(spark, data_dir), new_work_folder(spark, "masks")
    )
    return to_cells(masks, SUBJECT_KEYS, XYZ, inside="data")


def apply_brain_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set non-brain voxels to 0 in every volume of the subjects that have a mask."""
    return masking.apply_mask(*_load_volumes_and_masks(spark, data_dir))


def denoise_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denoise the masked subjects' volumes with non-local means and store them by subject."""
    volumes, masks = _load_volumes_and_masks(spark, data_dir)
    denoised = denoise(volumes, checkpoint(masks))
    stored = save(
        denoised, new_work_folder(spark, "denoised"), diffusion.SUBJECT_LAYOUT
    )
    return to_cells(stored, VOLUME_KEYS, XYZ, denoised="data")


def floor_log_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor each signal at its subject's smallest positive value and compute its logarithm."""
    return floor_signal(read_volumes(spark, data_dir))


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seven regressors of the tensor model for each subject and volume."""
    return gradients.build_design_matrix(read_gradients(spark, data_dir))


def signal_design_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each subject's voxel-by-volume matrix of log signals by its design matrix."""
    scans = (
        read_volumes(spark, data_dir)
        .attach(design_matrix(spark, data_dir), VOLUME_KEYS)
        .load()
    )
    voxels = to_cells(
        scans, [*SUBJECT_KEYS, *gradients.DESIGN_MATRIX_TERMS], XYZ, v="data"
    )
    log_signals = voxels.withColumn("log_v", expr("ln(greatest(v, 1D))"))
    return matmul(log_signals, VOXEL_KEYS, "log_v", list(gradients.DESIGN_MATRIX_TERMS))


def tensor_fit_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tensor to each voxel by ordinary least squares."""
    scans = tensors.attach_design_rows(
        read_volumes(spark, data_dir), read_gradients(spark, data_dir)
    )
    fits = tensors.fit_tensors(scans, weighted=False)
    return tensors.voxels(fits, tensors.COEFFICIENT_COLUMNS).drop("inside")


def tensor_fit_wls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tensor to each brain voxel by weighted least squares."""
    voxels = tensors.voxels(
        _fit_brain_tensors(spark, data_dir), tensors.COEFFICIENT_COLUMNS
    )
    return voxels.where("inside").drop("inside")


def tensor_eigen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brain voxel's principal diffusivities and, where defined, fibre direction."""
    eigen = tensors.decompose_tensors(_fit_brain_tensors(spark, data_dir), 1)
    direction_names = tensors.EIGENVECTOR_COLUMNS[:3]
    voxels = tensors.voxels(eigen, tensors.EIGENVALUE_COLUMNS + direction_names).where(
        "inside"
    )
    direction_columns = [
        when(has_principal_direction(), col(name)).alias(name)
        for name in direction_names
    ]
    return voxels.select(*VOXEL_KEYS, *tensors.EIGENVALUE_COLUMNS, *direction_columns)


def fibre_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length, endpoints and mean anisotropy of a tract through each white matter voxel.

    The tracts themselves are stored by subject, each with its points in order.
    """
    stored = diffusion.store_tracts(
        *_read_raw_tables(spark, data_dir), new_work_folder(spark, "tracts")
    )
    return tracts.summarize_tracts(stored)


def anisotropy_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute whole-image anisotropy, diffusivity and white matter maps from the raw signal."""
    return tensors.compute_anisotropy_maps(
        tensors.decompose_tensors(_fit_brain_tensors(spark, data_dir))
    )


def white_matter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute brain size, white matter fraction and mean tensor metrics per subject."""
    agg_exprs = [
        "count_if(inside) AS n_brain",
        "count_if(white_matter) AS n_white",
        "try_divide(count_if(white_matter), count_if(inside)) AS white_share",
        "avg(if(inside, fa, NULL)) AS mean_fa",
        "avg(if(inside, md, NULL)) AS mean_md",
        "avg(if(white_matter, fa, NULL)) AS white_fa",
    ]
    return (
        anisotropy_maps(spark, data_dir)
        .groupBy(*SUBJECT_KEYS)
        .agg(*map(expr, agg_exprs))
    )


def tissue_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the tissue of each brain or labelled voxel with a model trained on manual labels."""
    return train_tissue_classifier(
        read_volumes(spark, data_dir),
        read_gradients(spark, data_dir),
        read_table(spark, data_dir, "tissue_labels"),
        new_work_folder(spark, "tissue"),
    )


def tissue_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the brain voxels of all subjects into three clusters by anisotropy and diffusivity."""
    brain_voxels = anisotropy_maps(spark, data_dir).where("inside")
    return cluster_tissues(brain_voxels.select(*VOXEL_KEYS, "fa", "md"))


def diffusion_tensors_from_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask, denoise and fit the uploaded volumes, returning each brain voxel's eigenvalues."""
    output_dir = new_work_folder(spark, "tensors")
    fits = diffusion.fit_tensors_from_volumes(
        *_read_raw_tables(spark, data_dir), output_dir
    )
    return fits.select(*VOXEL_KEYS, "block_id", *tensors.EIGENVALUE_COLUMNS, "fa", "md")


def diffusion_maps_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each subject's diffusion maps from its files and also write them as NIfTI images."""
    files = read_table(spark, data_dir, "scan_files")
    return build_maps_from_files(spark, files, new_work_folder(spark, "maps"))


def _read_raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "dwi_volumes"), read_table(
        spark, data_dir, "gradient_files"
    )


def _load_volumes_and_masks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    volumes = read_volumes(spark, data_dir)
    b0_volumes = gradients.b0_volumes(volumes, read_gradients(spark, data_dir))
    return volumes.load(), masking.brain_masks(b0_volumes.load())


def _fit_brain_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    scans = tensors.attach_design_rows(
        read_volumes(spark, data_dir), read_gradients(spark, data_dir)
    )
    return tensors.fit_tensors(scans, masking.brain_masks(scans.where("is_b0").load()))
