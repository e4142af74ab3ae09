"""Matching each exposure's spatially varying PSF to a common circular target PSF.

The kernel that maps the learned PSF to the target is solved for by regularized least squares on a
grid of nodes across the sensor (Darnell et al. 2009). It is interpolated linearly between nodes, so
there are no seams. Only the models are sent over the network: each exposure is a single row and is
convolved within its partition.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lumatile.model import EXPOSURE, NOT_CLEAN_MASK, NOT_GOOD_MASK, SAT
from lumatile.operators.arrow import map_rows
from lumatile.operators.sky.background import BIN_SIZE, estimate_background
from lumatile.operators.sky.empirical_psf import STAMP_RADIUS, PsfModel
from lumatile.operators.sky.exposures import PLANE_COLUMNS, planes_of
from lumatile.operators.staging import broadcast_if_small, stage
from lumatile.operators.stencils import gaussian_taps, separable_sum

PSF_MODEL_COLUMNS = ["n_components", "degree", "basis", "trends"]
# Missing pixels are interpolated from their immediate neighbours before convolution.
FILL_TAPS = gaussian_taps(0.5, 1)


@dataclass(frozen=True)
class TargetBlur:
    """A circular Gaussian of width `sigma`, matched with kernels of `radius` at `nodes` per axis.

    `damping` is the regularization penalty on a kernel's noise gain. It keeps the kernels smooth
    and limits sharpening. An exposure is rejected if, at any node, its matched PSF differs from
    the target by more than `max_error`, relative to the target's norm.
    """

    sigma: float = 2.0
    radius: int = 6
    nodes: int = 5
    damping: float = 1e-3
    max_error: float = 0.1

    def __post_init__(self):
        if min(self.sigma, self.damping) <= 0 or self.radius < 0 or self.nodes < 2:
            raise ValueError(
                "sigma and damping must be positive, with 2 nodes and a radius from 0"
            )

    def kernel(self, psf: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the matching kernel for `psf`, constrained to sum to 1, and its relative error."""
        side = 2 * self.radius + 1
        taps = gaussian_taps(self.sigma**2, STAMP_RADIUS + self.radius)
        target = np.outer(taps, taps).ravel() / taps.sum() ** 2
        windows = sliding_window_view(np.pad(psf, 2 * self.radius), (side, side))
        design = windows.reshape(len(target), -1)
        normal_matrix = design.T @ design + self.damping * np.eye(side * side)
        unconstrained, correction = np.linalg.solve(
            normal_matrix, np.c_[design.T @ target, np.ones(side * side)]
        ).T
        kernel = (
            unconstrained + correction * (1 - unconstrained.sum()) / correction.sum()
        )
        error = np.linalg.norm(design @ kernel - target) / np.linalg.norm(target)
        return kernel.reshape(side, side), error


def match_to_model(
    exposures: DataFrame,
    models: DataFrame,
    target: TargetBlur = TargetBlur(),
    bin_size: int = BIN_SIZE,
) -> DataFrame:
    """Match untiled, accepted exposures to the target PSF and `seeing`, adding their worst `match_error`.

    Fluxes and the sky background are preserved, so the result is a drop-in replacement for the
    input. The variance plane is also unchanged: noise is now correlated between neighbours, so it
    holds each pixel's contribution to the variance of a sum. Pixels that are not good become null,
    and the SAT mask is dilated by the target's width.

    An exposure that cannot be matched is left unchanged, with `reason` `no_model` or `unmatchable`.
    """

    def match_exposure(exposure):
        planes = planes_of(exposure)
        if exposure.basis is None:
            yield "no_model", None, exposure.seeing, *planes
            return
        size = exposure.width, exposure.height
        nodes = np.array(
            [*product(*(np.linspace(-0.5, n - 0.5, target.nodes) for n in size))]
        )
        kernels, errors = zip(
            *map(target.kernel, PsfModel.of(exposure).centred(nodes, size))
        )
        if not (error := np.max(errors)) <= target.max_error:
            yield "unmatchable", error, exposure.seeing, *planes
            return

        background = estimate_background(planes.usable(NOT_CLEAN_MASK).image, bin_size)
        signal = planes.usable(NOT_GOOD_MASK).image - background
        matched = _convolve_spatially_varying(
            _fill_gaps(signal), nodes, kernels, target
        )
        sat_radius = round(target.sigma)
        dilated_sat = (
            separable_sum(
                np.pad(planes.mask & SAT, sat_radius), np.ones(2 * sat_radius + 1, int)
            )
            > 0
        )
        image = np.where(np.isnan(signal), np.nan, matched + background)
        yield None, error, target.sigma, image, planes.variance, planes.mask | SAT * dilated_sat

    max_array_size = expr("coalesce(max(greatest(size(basis), size(trends))), 0)")
    staged_models = stage(
        models.select(*EXPOSURE, *PSF_MODEL_COLUMNS), longest=max_array_size
    )
    model_lookup = broadcast_if_small(
        staged_models.table, staged_models.rows, staged_models.metrics["longest"]
    )
    replaced_columns = ["seeing", *PLANE_COLUMNS]
    dtypes = dict(exposures.dtypes)
    output_fields = [
        "reason string",
        "match_error double",
        *(f"{n} {dtypes[n]}" for n in replaced_columns),
    ]
    passthrough_columns = [
        n
        for n in exposures.columns
        if n not in (*replaced_columns, "reason", "match_error")
    ]
    return map_rows(
        exposures.join(model_lookup, EXPOSURE, "left"),
        match_exposure,
        ", ".join(output_fields),
        passthrough_columns,
    )


def _fill_gaps(signal: np.ndarray) -> np.ndarray:
    """Interpolate NaN pixels from their neighbours; those with no valid neighbour become 0 (sky level)."""
    is_valid = ~np.isnan(signal)
    total, weight = (
        separable_sum(np.pad(np.where(is_valid, plane, 0.0), 1), FILL_TAPS)
        for plane in (signal, 1.0)
    )
    filled = np.divide(total, weight, out=np.zeros_like(total), where=weight > 0)
    return np.where(is_valid, signal, filled)


def _convolve_spatially_varying(
    signal: np.ndarray,
    nodes: np.ndarray,
    kernels: tuple[np.ndarray, ...],
    target: TargetBlur,
) -> np.ndarray:
    """Convolve each node's bilinearly weighted share of the signal with its kernel, conserving flux."""
    margin = target.radius
    matched = np.zeros(np.add(signal.shape, 2 * target.radius))
    for node, kernel in zip(nodes, kernels, strict=True):
        row_weights, column_weights = (
            np.maximum(1 - np.abs(np.arange(n) - position) * (target.nodes - 1) / n, 0)
            for n, position in zip(signal.shape, node[::-1], strict=True)
        )
        rows = np.flatnonzero(row_weights)
        columns = np.flatnonzero(column_weights)
        if rows.size and columns.size:
            weighted = signal[np.ix_(rows, columns)] * np.outer(
                row_weights[rows], column_weights[columns]
            )
            windows = sliding_window_view(np.pad(weighted, 2 * margin), kernel.shape)
            convolved = np.einsum("yxij,ij->yx", windows, kernel)
            matched[rows[0] :, columns[0] :][
                : len(convolved), : convolved.shape[1]
            ] += convolved
    return matched[margin:, margin:][: len(signal), : signal.shape[1]]
