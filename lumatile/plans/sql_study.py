"""SQL interface to the diffusion study, with named tables as inputs and output.

| Table                     | One row per                   | Bucketed by           |
| ------------------------- | ----------------------------- | --------------------- |
| `study_volumes`           | valid volume                  | subject_id, lot       |
| `study_masks`             | subject's mask and batch      | subject_id, lot       |
| `study_gradients`         | volume of a valid subject     | subject_id            |
| `study_rejected_subjects` | subject that cannot be fitted | subject_id            |
| `study_fits`              | piece of a subject's block    | subject_id, block_id  |

`lot` identifies a batch of 32 consecutive volume numbers, and a scan's mask is replicated for each
batch. This lets volumes join to their mask without a shuffle while still spreading a long scan
across many buckets.
"""

from collections.abc import Iterator
from functools import partial
from math import prod
from operator import attrgetter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lumatile.model import SUBJECT_KEYS, VOLUME_KEYS
from lumatile.operators.aggregates import Aggregate
from lumatile.operators.mri import tensors
from lumatile.operators.mri.denoise import NonLocalMeans, denoise_masked_volume
from lumatile.operators.mri.gradients import explode_gradients, parse_gradient_files
from lumatile.operators.mri.masking import brain_masks
from lumatile.operators.mri.volumes import load_valid_volumes
from lumatile.operators.sql_functions import (
    Image,
    register_aggregate,
    register_functions,
    register_table_function,
)
from lumatile.operators.staging import checkpoint
from lumatile.operators.tiles import (
    BOX_SCHEMA,
    assemble_images,
    block_grid,
    cube_side,
    cube_grid,
    pieces,
)
from lumatile.plans.screening import validate_subjects
from lumatile.sources.warehouse import Warehouse

BATCH_KEYS = ["subject_id", "lot"]
BATCH_SIZE = 32

# Masks compress so well in Parquet that Spark would broadcast far too many, hence the MERGE hint.
# Denoising a volume costs far more than shuffling it, so the result is repartitioned by volume.
FIT_BLOCKS_SQL = """
    WITH designs AS (
        SELECT subject_id, vol, design_row(bval, gx, gy, gz) AS design,
               count(*) OVER (PARTITION BY subject_id) AS depth
        FROM study_gradients ANTI JOIN study_rejected_subjects USING (subject_id)
    ),
    masked AS (
        SELECT /*+ MERGE(study_masks), REPARTITION(subject_id, vol) */
               subject_id, vol, shape, data, inside
        FROM study_volumes JOIN study_masks USING (subject_id, lot)
    ),
    denoised AS (
        SELECT subject_id, vol, design, piece.*
        FROM masked JOIN designs USING (subject_id, vol),
             LATERAL denoised_blocks(shape, data, inside, :blocks_per_axis, depth) AS piece
    ),
    fitted AS (
        SELECT subject_id, block_id, origin, shape, fit_block(vol, design, shape, data) AS fit
        FROM denoised
        GROUP BY subject_id, block_id, origin, shape
    )
    SELECT subject_id, block_id, origin, shape, fit.* FROM fitted
"""

BLOCK_REPORT_SQL = """
    SELECT subject_id, block_id, max(n_vols) AS n_vols, count(*) AS n_voxels,
           count(voxel.l1) AS n_inside,
           avg(fractional_anisotropy(voxel.l1, voxel.l2, voxel.l3)) AS mean_fa,
           avg((voxel.l1 + voxel.l2 + voxel.l3) / 3) AS mean_md
    FROM study_fits LATERAL VIEW explode(arrays_zip(l1, l2, l3)) AS voxel
    GROUP BY subject_id, block_id
"""


def store_study(
    warehouse: Warehouse, uploads: DataFrame, gradient_files: DataFrame
) -> None:
    """Write the study's volumes, masks, gradients and rejected subjects to warehouse tables."""
    parsed_gradients = checkpoint(parse_gradient_files(gradient_files))
    gradients = warehouse.store(
        explode_gradients(parsed_gradients), "study_gradients", SUBJECT_KEYS
    )
    volumes = load_valid_volumes(uploads).label(lot=expr(f"int(vol div {BATCH_SIZE})"))
    warehouse.store(
        volumes.load().select(*VOLUME_KEYS, "lot", "shape", "data"),
        "study_volumes",
        BATCH_KEYS,
    )

    scans = tensors.attach_design_rows(volumes, gradients)
    rejected = validate_subjects(uploads, parsed_gradients, scans).where(
        "reason IS NOT NULL"
    )
    warehouse.store(rejected, "study_rejected_subjects", SUBJECT_KEYS)

    masks = assemble_images(brain_masks(scans.where("is_b0").load()), SUBJECT_KEYS)
    batch_masks = (
        volumes.catalog.select(*BATCH_KEYS)
        .distinct()
        .join(masks.hint("merge"), SUBJECT_KEYS)
    )
    warehouse.store(
        batch_masks.selectExpr(*BATCH_KEYS, "data AS inside"), "study_masks", BATCH_KEYS
    )


def register_study_functions(
    spark: SparkSession, method: NonLocalMeans = NonLocalMeans()
) -> None:
    """Register the SQL functions from `register_functions`, plus the following two.

    * `denoised_blocks(shape, data, inside, parts, depth)` is a table function that denoises a
      volume and splits it into `parts` blocks per axis. It returns piece_no, block_id, origin,
      shape and data, which is null outside the brain. A block too large to aggregate across
      `depth` volumes is split into smaller pieces.
    * `fit_block(vol, design, shape, data)` is an aggregate over the volumes of one such piece. It
      returns n_vols and the eigenvalue planes l1, l2 and l3.
    """
    register_functions(spark)
    input_schema = "shape array<int>, data array<float>, inside array<boolean>, parts int, depth bigint"
    output_schema = f"block_id int, {BOX_SCHEMA}, data array<double>"
    denoise_and_split = partial(_denoise_and_split_volume, method=method)
    register_table_function(
        spark, "denoised_blocks", denoise_and_split, input_schema, output_schema
    )

    eigenvalue_schema = ", ".join(
        f"{name} array<double>" for name in tensors.EIGENVALUE_COLUMNS
    )
    fit_aggregate = Aggregate(
        list,
        _append_block,
        list.__iadd__,
        _fit_block,
        f"n_vols int, {eigenvalue_schema}",
    )
    input_schema = "vol int, design array<double>, shape array<int>, data array<double>"
    register_aggregate(spark, "fit_block", fit_aggregate, input_schema)


def fit_blocks(
    warehouse: Warehouse,
    blocks_per_axis: int = 4,
    method: NonLocalMeans = NonLocalMeans(),
) -> DataFrame:
    """Fit tensors to a stored study in SQL, write `study_fits`, and return a per-block summary."""
    spark = warehouse.spark
    warehouse.attach()
    register_study_functions(spark, method)
    fits = spark.sql(FIT_BLOCKS_SQL, {"blocks_per_axis": blocks_per_axis})
    warehouse.store(fits, "study_fits", [*SUBJECT_KEYS, "block_id"])
    return spark.sql(BLOCK_REPORT_SQL)


def _denoise_and_split_volume(volume: tuple, method: NonLocalMeans) -> Iterator[tuple]:
    shape = volume.shape
    grid = block_grid(volume.parts)
    denoised = denoise_masked_volume(
        volume.data.reshape(shape), volume.inside.reshape(shape), method
    )
    full_image = Image(shape, (0,) * len(shape), shape, denoised)
    # When block boundaries coincide, only the last one starts a non-empty block.
    axis_indexes = [
        {start: i for i, start in enumerate(boundaries[:-1])}
        for boundaries in grid(full_image)
    ]
    for block in pieces(full_image, grid):
        block_id = 0
        for index_by_start, start in zip(axis_indexes, block.origin, strict=True):
            block_id = block_id * volume.parts + index_by_start[start]
        for piece in pieces(block, cube_grid(cube_side(volume.depth))):
            has_brain = not np.isnan(piece.data).all()
            yield block_id, piece.origin, piece.shape, piece.data if has_brain else None


def _append_block(state: list, piece: tuple) -> list:
    state.append(piece)
    return state


def _fit_block(state: list) -> tuple:
    volumes = sorted(state, key=attrgetter("vol"))
    eigenvalues = np.full(
        (len(tensors.EIGENVALUE_COLUMNS), prod(volumes[0].shape)), np.nan
    )
    if volumes[0].data is not None:
        brain_mask = ~np.isnan(volumes[0].data)
        signal = np.stack([volume.data[brain_mask] for volume in volumes], axis=1)
        design = np.array([volume.design for volume in volumes])
        eigenvalues[:, brain_mask] = tensors.fit_principal_diffusivities(design, signal)
    return len(volumes), *eigenvalues
