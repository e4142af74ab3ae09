"""Diffusion tensor fitting (Basser et al. 1994) and derived maps.

Fitting a voxel requires all of its volumes, so scans are rechunked from volumes to spatial blocks
in one shuffle. Each chunk carries its volume's design matrix row, and the mask is shuffled as an
extra volume, which avoids a per-voxel join. Fits are tiles with one plane per coefficient.
"""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit

from lumatile.functions.diffusion import (
    fractional_anisotropy,
    is_white_matter,
    mean_diffusivity,
)
from lumatile.model import SUBJECT_KEYS, VOLUME_KEYS, XYZ
from lumatile.operators.arrow import GEOMETRY_COLUMNS, map_groups, map_rows
from lumatile.operators.image_set import ImageSet
from lumatile.operators.mri.gradients import DESIGN_MATRIX_TERMS, build_design_matrix
from lumatile.operators.staging import broadcast_if_small
from lumatile.operators.tiles import cube_grid, cut_tiles, cube_side_expr, to_cells

TENSOR_COLUMNS = ["dxx", "dxy", "dyy", "dxz", "dyz", "dzz"]
COEFFICIENT_COLUMNS = [*TENSOR_COLUMNS, "log_s0"]
# Index into TENSOR_COLUMNS for each element of the symmetric matrix.
TENSOR_MATRIX_INDICES = [[0, 1, 3], [1, 2, 4], [3, 4, 5]]
EIGENVALUE_COLUMNS = ["l1", "l2", "l3"]
EIGENVECTOR_COLUMNS = [f"e{rank}_{axis}" for rank in (1, 2, 3) for axis in XYZ]

# A design matrix has full rank if its smallest singular value exceeds this fraction of its largest.
RANK_TOLERANCE = 1e-6
# The minimum diffusivity attenuates the signal by this much at the strongest diffusion weighting.
MIN_ATTENUATION = 1e-6
# Up to this ratio between a voxel's weights, the normal equations are accurate enough.
MAX_WEIGHT_RATIO = 1e4
# Beyond that, the pseudoinverse treats singular values up to this fraction of the largest as 0.
SINGULAR_VALUE_CUTOFF = 1e-15
MASK_VOLUME_ID = -1


def attach_design_rows(volumes: ImageSet, gradients: DataFrame) -> ImageSet:
    """Add `is_b0`, the design matrix row and `depth` (volumes per scan) to volumes with a gradient.

    Each window partition is bounded by the length of one gradient file, so the count is safe.
    """
    with_design = volumes.attach(build_design_matrix(gradients, "is_b0"), VOLUME_KEYS)
    return with_design.label(
        depth=count("*").over(Window.partitionBy(*SUBJECT_KEYS))
    ).staged()


def find_full_rank_subjects(design_rows: DataFrame) -> DataFrame:
    """Return the subjects with a full-rank design matrix. Each group is one gradient file's rows."""

    def check_rank(rows):
        if _has_full_rank(_build_design_matrix(list(rows))):
            yield (True,)

    full_rank = map_groups(
        design_rows.select(*VOLUME_KEYS, *DESIGN_MATRIX_TERMS),
        SUBJECT_KEYS,
        check_rank,
        "ok boolean",
        ["vol"],
    )
    return full_rank.select(*SUBJECT_KEYS)


def fit_tensors(
    scans: ImageSet,
    masks: DataFrame | None = None,
    weighted: bool = True,
    min_signal: float = 1.0,
    fit_outside: bool = False,
) -> DataFrame:
    """Fit the log signal by least squares, for full-rank scans from `attach_design_rows`.

    A `weighted` fit weights each volume by the signal predicted by the ordinary fit. With
    `masks`, the plane `inside` marks the brain, and all other planes are 0 outside it. Subjects
    without a mask are then dropped. Set `fit_outside` to fit every voxel regardless of the mask.
    Blocks whose signal is entirely null, which can happen outside the brain, are skipped.
    """

    def fit_block(group):
        volumes = list(group)
        has_mask = volumes[0].vol == MASK_VOLUME_ID
        inside = (
            volumes.pop(0).data > 0
            if has_mask
            else np.full(volumes[0].data.size, not use_masks)
        )
        design = _build_design_matrix(volumes)
        if (use_masks and not has_mask and not fit_outside) or not _has_full_rank(
            design
        ):
            return
        fit_mask = inside | fit_outside
        signal = np.stack(
            [volume.data[fit_mask] for volume in volumes], axis=1, dtype=float
        )
        planes = np.zeros((len(COEFFICIENT_COLUMNS), inside.size))
        planes[:, fit_mask] = _solve_least_squares(
            design, np.log(np.maximum(signal, min_signal)), weighted
        ).T
        planes[-1, fit_mask] *= -1
        yield MIN_ATTENUATION / -design.min(), inside, *planes

    use_masks = masks is not None
    tiles = scans.load().select(
        *VOLUME_KEYS, *DESIGN_MATRIX_TERMS, "depth", *GEOMETRY_COLUMNS, "data"
    )
    if use_masks:
        depths = broadcast_if_small(
            scans.catalog.select(*SUBJECT_KEYS, "depth").distinct(), scans.max_images
        )
        mask_columns = {
            "vol": lit(MASK_VOLUME_ID),
            "data": col("data").cast("array<float>"),
        }
        tiles = tiles.unionByName(
            masks.join(depths, SUBJECT_KEYS).withColumns(mask_columns), True
        )
    blocks = cut_tiles(
        tiles.withColumn("side", cube_side_expr("depth")), cube_grid("side")
    )
    blocks = blocks.where("data[0] IS NOT NULL OR array_max(data) IS NOT NULL")
    coefficient_schema = ", ".join(
        f"{name} array<double>" for name in COEFFICIENT_COLUMNS
    )
    output_schema = (
        f"min_diffusivity double, inside array<boolean>, {coefficient_schema}"
    )
    return map_groups(
        blocks, [*SUBJECT_KEYS, *GEOMETRY_COLUMNS], fit_block, output_schema, ["vol"]
    )


def replace_signal(scans: ImageSet, tiles: DataFrame) -> ImageSet:
    """Return the scans with their pixel data replaced by `tiles`, such as denoised tiles."""
    return replace(
        scans,
        pixels=tiles.select(*VOLUME_KEYS, *GEOMETRY_COLUMNS, "data"),
        link=VOLUME_KEYS,
    )


def decompose_tensors(fits: DataFrame, vectors: int = 0) -> DataFrame:
    """Replace the tensors with their eigenvalues, largest first, and leading eigenvectors.

    Eigenvalues are clipped from below at `min_diffusivity`. Each eigenvector's sign is chosen so
    that its largest-magnitude component is positive. Voxels that were not fitted stay 0.
    """
    output_columns = EIGENVALUE_COLUMNS + EIGENVECTOR_COLUMNS[: 3 * vectors]

    def decompose_tile(tile):
        elements = np.stack([getattr(tile, name) for name in TENSOR_COLUMNS], axis=1)
        is_fitted = tile.inside | elements.any(axis=1)
        matrices = elements[is_fitted][:, TENSOR_MATRIX_INDICES]
        planes = np.zeros((len(output_columns), len(is_fitted)))
        if vectors:
            eigenvalues, eigenvectors = np.linalg.eigh(matrices)
            axes = eigenvectors.transpose(2, 1, 0)[::-1][:vectors]
            largest_components = np.take_along_axis(
                axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1
            )
            planes[3:, is_fitted] = (axes * np.sign(largest_components)).reshape(
                3 * vectors, len(matrices)
            )
        else:
            eigenvalues = np.linalg.eigvalsh(matrices)
        planes[:3, is_fitted] = np.maximum(eigenvalues.T[::-1], tile.min_diffusivity)
        yield planes

    output_schema = ", ".join(f"{name} array<double>" for name in output_columns)
    return map_rows(
        fits,
        decompose_tile,
        output_schema,
        [*SUBJECT_KEYS, *GEOMETRY_COLUMNS, "inside", "log_s0"],
    )


def voxels(
    tiles: DataFrame, planes: list[str], passthrough_columns: list[str] = SUBJECT_KEYS
) -> DataFrame:
    """Explode fitted tiles into one row per voxel, with `inside` and the named planes."""
    return to_cells(
        tiles, passthrough_columns, XYZ, **{name: name for name in ["inside", *planes]}
    )


def with_diffusion_metrics(cells: DataFrame) -> DataFrame:
    """Add fractional anisotropy `fa` and mean diffusivity `md` to cells with eigenvalues."""
    return cells.withColumns({"fa": fractional_anisotropy(), "md": mean_diffusivity()})


def compute_anisotropy_maps(eigen_tiles: DataFrame) -> DataFrame:
    """Return `inside`, `fa`, `md` and `white_matter` for each voxel of the decomposed fits."""
    cells = with_diffusion_metrics(voxels(eigen_tiles, EIGENVALUE_COLUMNS)).drop(
        *EIGENVALUE_COLUMNS
    )
    return cells.withColumn("white_matter", is_white_matter())


def fit_principal_diffusivities(
    design: np.ndarray, signal: np.ndarray, min_signal: float = 1.0
) -> np.ndarray:
    """Return planes l1, l2 and l3 from a weighted fit of a (voxel, volume) array. Runs in a kernel."""
    coefficients = _solve_least_squares(
        design, np.log(np.maximum(signal, min_signal)), weighted=True
    )
    eigenvalues = np.linalg.eigvalsh(coefficients[:, TENSOR_MATRIX_INDICES])
    return np.maximum(eigenvalues.T[::-1], MIN_ATTENUATION / -design.min())


def _build_design_matrix(rows: list[tuple]) -> np.ndarray:
    return np.array(
        [[getattr(row, name) for name in DESIGN_MATRIX_TERMS] for row in rows], float
    )


def _has_full_rank(design: np.ndarray) -> bool:
    if len(design) < len(DESIGN_MATRIX_TERMS) or not np.isfinite(design).all():
        return False
    singular_values = np.linalg.svd(design, compute_uv=False)
    return singular_values[-1] > RANK_TOLERANCE * singular_values[0]


def _solve_least_squares(
    design: np.ndarray, log_signal: np.ndarray, weighted: bool
) -> np.ndarray:
    """Return the least-squares coefficients for each row of `log_signal`.

    Solves in an orthonormal basis of the design matrix. The ordinary fit is then a single matrix
    product, and the weighted normal equations are only as ill-conditioned as the weights.
    """
    basis, singular_values, vh = np.linalg.svd(design, full_matrices=False)
    solution = log_signal @ basis
    if weighted:
        predicted = solution @ basis.T
        weights = np.exp(predicted - predicted.max(axis=1, keepdims=True))
        well_conditioned = weights.min(axis=1) * MAX_WEIGHT_RATIO > 1
        residuals = log_signal - predicted
        solution[well_conditioned] += _solve_normal_equations(
            basis, weights[well_conditioned] ** 2, residuals[well_conditioned]
        )
        pseudoinverses = np.linalg.pinv(
            weights[~well_conditioned, :, None] * basis, SINGULAR_VALUE_CUTOFF
        )
        solution[~well_conditioned] += np.einsum(
            "vcn,vn->vc",
            pseudoinverses,
            weights[~well_conditioned] * residuals[~well_conditioned],
        )
    return solution / singular_values @ vh


def _solve_normal_equations(
    basis: np.ndarray, squared_weights: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Solve one weighted fit per row, with an iterative refinement step to restore full precision."""
    n_terms = basis.shape[1]
    outer_products = (basis[:, :, None] * basis[:, None, :]).reshape(
        len(basis), n_terms * n_terms
    )
    gram = (squared_weights @ outer_products).reshape(-1, n_terms, n_terms)
    solution = np.zeros((len(targets), n_terms))
    for _ in range(2):
        rhs = (squared_weights * (targets - solution @ basis.T)) @ basis
        solution += np.linalg.solve(gram, rhs[..., None])[..., 0]
    return solution
