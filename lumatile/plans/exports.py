"""Export uploaded scans as NIfTI files for use in other tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, lit

from lumatile.functions.paths import subject_path
from lumatile.model import SUBJECT_KEYS
from lumatile.operators.mri.volumes import load_valid_volumes
from lumatile.sources import nifti
from lumatile.sources.store import save


def export_scans(
    uploads: DataFrame, output: str, affine: Sequence[float] = nifti.IDENTITY_AFFINE
) -> DataFrame:
    """Write each subject's kept volumes as `archive/dmri/<subject>/data.nii.gz`; return the files.

    A scan that the format cannot hold is never cut short. It goes to `rejected_subjects`.
    """
    scans = load_valid_volumes(uploads).with_depth(SUBJECT_KEYS)
    oversized = scans.load().where(
        nifti.exceeds_size_limit("depth", array_max("extent"))
    )
    rejected = oversized.selectExpr(
        *SUBJECT_KEYS, "'too_large_for_nifti' AS reason"
    ).distinct()
    volumes = scans.exclude(
        save(rejected, f"{output}/rejected_subjects"), SUBJECT_KEYS
    ).load()
    output_dir = f"{output}/archive"
    path = subject_path("subject_id")
    return nifti.write_nifti(
        volumes, output_dir, SUBJECT_KEYS, path, lit(list(affine)), order="vol"
    )
