"""File-based diffusion MRI job that reads one directory per subject and writes NIfTI images."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, concat, lit, transform, xxhash64

from lumatile.functions.diffusion import fractional_anisotropy, mean_diffusivity
from lumatile.functions.paths import (
    SCAN_FILENAME,
    extract_subject_filename,
    extract_subject_id,
)
from lumatile.functions.pixels import all_finite
from lumatile.model import SUBJECT_KEYS, VOLUME_KEYS
from lumatile.operators.arrow import GEOMETRY_COLUMNS
from lumatile.operators.image_set import DIGEST_COLUMN, ImageSet, in_first_n_keys
from lumatile.operators.mri import tensors
from lumatile.operators.mri.denoise import NonLocalMeans, denoise
from lumatile.operators.mri.gradients import (
    explode_gradients,
    renumber_volumes,
    parse_gradient_files,
)
from lumatile.operators.mri.masking import brain_masks
from lumatile.operators.staging import checkpoint, broadcast_if_small, stage
from lumatile.operators.tiles import CUBE_SIDE, assemble_images, cube_grid, cut_tiles
from lumatile.plans.screening import screen_subjects
from lumatile.sources.files import exists, load_file_table, read_text
from lumatile.sources.nifti import read_nifti, write_nifti

MASK_FILE = "mask.nii.gz"
DENOISED_FILE = "denoised.nii.gz"
MAP_FILES = {"fa.nii.gz": fractional_anisotropy, "md.nii.gz": mean_diffusivity}
NOTE_LENGTH = 32


def build_maps_from_files(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    n_subjects: int | None = None,
    method: NonLocalMeans = NonLocalMeans(),
) -> DataFrame:
    """Build anisotropy maps from subject directories, optionally limited to the first `n_subjects`.

    Writes mask, denoised, fa and md images to `dmri/<subject>/` under `output`, along with the
    `rejected_subjects` table. Masks and denoised scans completed by an earlier run are reused if
    the fingerprint in their headers matches the current inputs and settings. Denoised scans are
    stored as doubles so that a resumed run produces identical results.
    """
    files = _list_subject_files(spark, source)
    if n_subjects is not None:
        files = files.where(in_first_n_keys(files, "subject_id", n_subjects))
    scans, affines = _load_valid_scans(files, output)
    writer = _SubjectOutputWriter(output, affines)

    # The denoised file has no gaps for excluded volumes, so index volumes by their position in it.
    scans = renumber_volumes(scans, "place").staged()

    def compute_masks(pending_scans: ImageSet) -> DataFrame:
        return brain_masks(pending_scans.where("is_b0").load())

    def denoise_scans(pending_scans: ImageSet) -> DataFrame:
        raw_volumes = pending_scans.load().selectExpr(
            *SUBJECT_KEYS, "place AS vol", "depth", *GEOMETRY_COLUMNS, "data"
        )
        return denoise(raw_volumes, checkpoint(masks), method)

    masks = writer.reuse_or_make(MASK_FILE, "uint8", scans, compute_masks)
    denoised = writer.reuse_or_make(
        DENOISED_FILE, "float64", scans, denoise_scans, repr(method)
    )
    signal = tensors.replace_signal(scans.label(vol=col("place")), denoised)
    eigen_tiles = checkpoint(
        tensors.decompose_tensors(tensors.fit_tensors(signal, masks))
    )
    for file_name, metric_fn in MAP_FILES.items():
        writer.write(
            file_name, "float64", _select_measure_tiles(eigen_tiles, metric_fn)
        )
    return tensors.compute_anisotropy_maps(eigen_tiles)


@dataclass(frozen=True)
class _SubjectOutputWriter:
    """Writes images to per-subject output directories, using the affine of each subject's scan."""

    output: str
    affines: DataFrame

    def write(self, file_name: str, datatype: str, tiles: DataFrame) -> None:
        """Write tiles as 4-D files if they have `vol` and `depth` columns, otherwise as 3-D files."""
        order_column = "vol" if "vol" in tiles.columns else None
        keys = [*VOLUME_KEYS, "depth"] if order_column else SUBJECT_KEYS
        labels = ["affine", *(column for column in tiles.columns if column == "note")]
        images = assemble_images(
            tiles.join(self.affines, SUBJECT_KEYS), keys, labels=labels
        )
        output_dir = f"{self.output}/dmri"
        path = concat("subject_id", lit(f"/{file_name}"))
        write_nifti(
            images,
            output_dir,
            SUBJECT_KEYS,
            path,
            col("affine"),
            datatype,
            order_column,
            adding=True,
        )

    def reuse_or_make(
        self,
        file_name: str,
        datatype: str,
        scans: ImageSet,
        compute: Callable[[ImageSet], DataFrame],
        settings: str = "",
    ) -> DataFrame:
        """Return each subject's image tiles, reusing up-to-date files and computing and writing the rest."""
        fingerprint_columns = "vol", "is_b0", "affine", lit(settings)
        fingerprints = scans.attach(self.affines, SUBJECT_KEYS).fingerprints(
            SUBJECT_KEYS, *fingerprint_columns
        )
        fingerprints = stage(
            fingerprints.selectExpr(
                *SUBJECT_KEYS, "'made from ' || hex(fingerprint) AS note"
            )
        )
        fingerprints = broadcast_if_small(
            fingerprints.table, fingerprints.rows, max_entries=NOTE_LENGTH
        )
        reusable_images = self._read(file_name, fingerprints)
        if reusable_images is not None:
            scans = scans.exclude(
                reusable_images.where("vol = 0"), SUBJECT_KEYS
            ).staged()
        new_tiles = checkpoint(compute(scans))
        self.write(file_name, datatype, new_tiles.join(fingerprints, SUBJECT_KEYS))
        if reusable_images is None:
            return new_tiles
        cast_exprs = [
            f"CAST({column} AS {dtype})" for column, dtype in new_tiles.dtypes
        ]
        return new_tiles.union(
            cut_tiles(reusable_images, cube_grid(CUBE_SIDE)).selectExpr(*cast_exprs)
        )

    def _read(self, file_name: str, fingerprints: DataFrame) -> DataFrame | None:
        spark = self.affines.sparkSession
        if not exists(spark, f"{self.output}/dmri"):
            return None
        files = _list_subject_files(spark, self.output).where(
            col("file_name") == file_name
        )
        decoded = read_nifti(
            files.join(fingerprints, SUBJECT_KEYS, "left_semi"), SUBJECT_KEYS
        )
        reusable_images = decoded.join(fingerprints, fingerprints.columns, "left_semi")
        return checkpoint(reusable_images.withColumnRenamed("n_vols", "depth"))


def _list_subject_files(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    key_columns = {
        "subject_id": extract_subject_id("file_path"),
        "file_name": extract_subject_filename("file_path"),
    }
    return (
        load_file_table(spark, source)
        .withColumns(key_columns)
        .where("subject_id IS NOT NULL")
    )


def _load_valid_scans(files: DataFrame, output: str) -> tuple[ImageSet, DataFrame]:
    """Return the finite volumes of subjects valid for tensor fitting, and every subject's affine."""
    gradient_files = read_text(
        files.where("file_name IN ('bvals', 'bvecs')"), [*SUBJECT_KEYS, "file_name"]
    )
    parsed_gradients = checkpoint(parse_gradient_files(gradient_files))

    # Gzip streams are neither splittable nor seekable, so checkpoint to decode them only once.
    decoded = checkpoint(
        read_nifti(files.where(col("file_name") == SCAN_FILENAME), SUBJECT_KEYS)
    )
    check_columns = {
        "finite": all_finite("data"),
        DIGEST_COLUMN: xxhash64("extent", "data"),
    }
    metadata = stage(decoded.withColumns(check_columns).drop("data"))
    pixels = decoded.select(*VOLUME_KEYS, *GEOMETRY_COLUMNS, "data")
    catalog = metadata.table.where("finite").select(*VOLUME_KEYS, DIGEST_COLUMN)
    volumes = ImageSet(catalog, pixels, VOLUME_KEYS, metadata.rows)

    headers = metadata.table.where("vol = 0 OR vol IS NULL")
    scans = tensors.attach_design_rows(volumes, explode_gradients(parsed_gradients))
    valid_scans = screen_subjects(
        _validate_scan_files(files, headers, parsed_gradients),
        parsed_gradients,
        scans,
        output,
    )
    return valid_scans, broadcast_if_small(
        headers.select(*SUBJECT_KEYS, "affine"), metadata.rows, max_entries=12
    )


def _validate_scan_files(
    files: DataFrame, headers: DataFrame, parsed_gradients: DataFrame
) -> DataFrame:
    """Return every subject, with a rejection `reason` if its scan file is missing or invalid."""
    reason_expr = """CASE WHEN reason IS NOT NULL THEN 'unreadable_scan: ' || reason
                     WHEN rank IS NULL THEN 'no_scan'
                     WHEN rank != 4 THEN 'scan_not_4d'
                     WHEN array_min(extent) < 2 THEN 'scan_too_thin'
                     WHEN n_gradients != n_vols THEN 'gradients_do_not_match_scan' END AS reason"""
    gradient_counts = parsed_gradients.where("reason IS NULL").selectExpr(
        *SUBJECT_KEYS, "size(bvals) AS n_gradients"
    )
    subjects = files.select(*SUBJECT_KEYS).distinct()
    subject_metadata = subjects.join(headers, SUBJECT_KEYS, "left").join(
        gradient_counts, SUBJECT_KEYS, "left"
    )
    return subject_metadata.selectExpr(*SUBJECT_KEYS, reason_expr)


def _select_measure_tiles(eigen_tiles: DataFrame, metric_fn: Callable) -> DataFrame:
    values = transform(
        arrays_zip(*tensors.EIGENVALUE_COLUMNS), lambda e: metric_fn(e.l1, e.l2, e.l3)
    )
    return eigen_tiles.select(*SUBJECT_KEYS, *GEOMETRY_COLUMNS, values.alias("data"))
