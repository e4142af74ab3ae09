"""Diffusion MRI jobs for uploaded volumes: brain masking, tensor fitting and tractography."""

from pyspark.sql import DataFrame

from lumatile.functions.indexing import block_id, components
from lumatile.model import SUBJECT_KEYS, VOLUME_KEYS, XYZ
from lumatile.operators.arrow import GEOMETRY_COLUMNS
from lumatile.operators.image_set import ImageSet, in_first_n_keys
from lumatile.operators.mri import tensors, tracts
from lumatile.operators.mri.denoise import NonLocalMeans, denoise
from lumatile.operators.mri.gradients import (
    b0_volumes,
    explode_gradients,
    parse_gradient_files,
)
from lumatile.operators.mri.masking import MASK_SCHEMA, brain_masks, count_mask_voxels
from lumatile.operators.mri.volumes import load_valid_volumes
from lumatile.operators.staging import checkpoint
from lumatile.plans.resuming import resume_stage, with_fingerprints
from lumatile.plans.screening import screen_subjects
from lumatile.sources.store import Table, bucketed_by, partitioned_by, save

SUBJECT_LAYOUT = bucketed_by("subject_id")
# Use one partition per mask so that a resumed run does not rewrite completed masks.
MASK_LAYOUT = partitioned_by("subject_id")


def store_brain_masks(
    uploads: DataFrame, gradient_files: DataFrame, output: str
) -> DataFrame:
    """Write `masks`, partitioned by subject, and `rejected_subjects` for those that fail validation."""
    return _store_masks(
        _load_valid_scans(uploads, gradient_files, output, for_fitting=False), output
    )


def update_brain_masks(
    volumes: ImageSet, gradients: DataFrame, output: str
) -> DataFrame:
    """Update `masks` incrementally and return each mask's voxel count and `reused` flag."""
    table = Table(gradients.sparkSession, f"{output}/masks", MASK_LAYOUT)
    masks = resume_stage(
        table, MASK_SCHEMA, b0_volumes(volumes, gradients), brain_masks, "vol"
    )
    return count_mask_voxels(masks, "reused")


def fit_tensors_from_volumes(
    uploads: DataFrame,
    gradient_files: DataFrame,
    output: str,
    n_subjects: int | None = None,
    blocks_per_axis: int = 4,
    method: NonLocalMeans = NonLocalMeans(),
) -> DataFrame:
    """Mask, denoise and fit tensors to uploaded scans, optionally limited to the first `n_subjects`.

    Writes `rejected_subjects`, `masks` and `tensors` (bucketed by subject and block). Returns
    `tensors`: one row per brain voxel with its eigenvalues, eigenvectors, fa and md.
    """
    if n_subjects is not None:
        subject_filter = in_first_n_keys(uploads, "subject_id", n_subjects)
        uploads = uploads.where(subject_filter)
        gradient_files = gradient_files.where(subject_filter)
    scans = _load_valid_scans(uploads, gradient_files, output, for_fitting=True)
    masks = _store_masks(scans, output)

    volumes = scans.load().select(*VOLUME_KEYS, *GEOMETRY_COLUMNS, "data")
    depths = scans.catalog.select(*SUBJECT_KEYS, "depth").distinct()
    denoised = denoise(volumes, masks, method, brain_only=True, depths=depths)
    masks = masks.where("array_contains(data, true)")
    tensor_tiles = tensors.fit_tensors(tensors.replace_signal(scans, denoised), masks)
    eigen_tiles = tensors.decompose_tensors(tensor_tiles, vectors=3)

    eigen_columns = tensors.EIGENVALUE_COLUMNS + tensors.EIGENVECTOR_COLUMNS
    brain_voxels = tensors.voxels(
        eigen_tiles, eigen_columns, [*SUBJECT_KEYS, "extent"]
    ).where("inside")
    block_id_col = block_id(XYZ, components("extent", XYZ), blocks_per_axis)
    result = (
        tensors.with_diffusion_metrics(brain_voxels)
        .withColumn("block_id", block_id_col)
        .drop("extent", "inside")
    )
    return save(result, f"{output}/tensors", bucketed_by("subject_id", "block_id"))


def store_tracts(
    uploads: DataFrame,
    gradient_files: DataFrame,
    output: str,
    tracking_config: tracts.TrackingConfig = tracts.TrackingConfig(),
) -> DataFrame:
    """Run tractography on the raw scans, seeding from every white matter voxel.

    Writes `rejected_subjects`, `masks` and `tracts` (partitioned by subject). Returns `tracts`.
    """
    scans = _load_valid_scans(uploads, gradient_files, output, for_fitting=True)
    eigen_tiles = tensors.decompose_tensors(
        tensors.fit_tensors(scans, _store_masks(scans, output)), vectors=1
    )
    tracts_df = tracts.trace_tracts(
        tracts.select_trackable_voxels(eigen_tiles), tracking_config
    )
    return save(tracts_df, f"{output}/tracts", partitioned_by("subject_id").in_place())


def _load_valid_scans(
    uploads: DataFrame, gradient_files: DataFrame, output: str, for_fitting: bool
) -> ImageSet:
    parsed_gradients = checkpoint(parse_gradient_files(gradient_files))
    scans = tensors.attach_design_rows(
        load_valid_volumes(uploads), explode_gradients(parsed_gradients)
    )
    return screen_subjects(uploads, parsed_gradients, scans, output, for_fitting)


def _store_masks(scans: ImageSet, output: str) -> DataFrame:
    b0_scans = scans.where("is_b0")
    masks = with_fingerprints(
        brain_masks(b0_scans.load()), b0_scans, SUBJECT_KEYS, "vol"
    )
    return save(masks, f"{output}/masks", MASK_LAYOUT).drop("fingerprint", "checksum")
