"""Difference imaging: subtract a PSF-matched coadd of all other visits from each visit.

The matching kernel is fitted by least squares, with one free parameter per kernel pixel, and is
regularized towards the identity kernel (Alard and Lupton 1998, Bramich 2008, Becker et al. 2012).

Building a separate coadd for each visit would be quadratic. Instead, all visits are summed once per
tile, and each visit's template is that sum minus its own contribution. Tiles include a halo of the
kernel radius to avoid artifacts at patch edges. A tile with few visits is aggregated and
differenced in a single task after one shuffle; a tile with many visits is treated as a hot key and
split across tasks.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, when

from lumatile.functions.pixels import is_clean
from lumatile.model import WARP_KEYS, YX, SkyMap
from lumatile.operators.aggregates import (
    FAN_IN,
    Aggregate,
    aggregate_groups,
    compute_hot_key_splits,
    map_groups_with_summary,
)
from lumatile.operators.arrow import (
    pack_by_key,
    map_groups,
    map_rows,
    pack_and_checkpoint,
)
from lumatile.operators.sky.coadd import clean_variance, is_packed_by_warp
from lumatile.operators.sky.patches import PatchTiling, is_inner, stitch_patches
from lumatile.operators.staging import (
    StagedTable,
    checkpoint,
    broadcast_if_small,
    lookup,
    scratch_table,
    stage,
)
from lumatile.operators.stencils import separable_sum
from lumatile.operators.tiles import (
    BOX_SCHEMA,
    GROUP_VALUES,
    SQUARE_SIDE,
    plane_ddl,
    to_cells,
    trim_halo,
)

TILE_KEYS = ["tile_x", "tile_y"]
SAMPLES_SCHEMA = (
    "position array<int>, v array<double>, variance array<double>, weight array<double>"
)
PAIR_SCHEMA = (
    "usable array<int>, v array<double>, noise array<double>, template array<double>"
)
DIFFERENCE_SCHEMA = """extent array<int>, n_usable bigint, n_changed bigint, diff array<double>,
                snr array<double>, kernel array<double>"""
# Number of pixel equations factorized per batch.
EQUATION_BATCH_SIZE = 1 << 13
# Up to this condition number, the normal equations give a kernel accurate to about ten digits.
MAX_CONDITION_NUMBER = 1e6


@dataclass(frozen=True)
class KernelMatchConfig:
    """Kernel radius, regularization strength towards the identity kernel, and SNR threshold."""

    radius: int = 2
    stiffness: float = 100.0
    threshold: float = 5.0

    def __post_init__(self):
        if self.radius < 0 or self.stiffness <= 0:
            raise ValueError(
                "a kernel needs a radius of at least 0 and a positive stiffness"
            )

    def offsets(self, side: int) -> np.ndarray:
        """Return the row-major offsets of the kernel taps in a flattened `side` x `side` tile."""
        axis_offsets = np.arange(-self.radius, self.radius + 1)
        return (axis_offsets[:, None] * side + axis_offsets).ravel()


class DifferenceResult(NamedTuple):
    """Patch tiles with `diff` and `snr` planes, and the `kernel` of each warp that has one.

    Each tile includes its warp's kernel. If both outputs are needed, persist the tiles and call
    `extract_warp_kernels` on the persisted result to avoid recomputing them.
    """

    tiles: DataFrame
    kernels: DataFrame


def pack_warps(pixels: DataFrame, sky: SkyMap) -> DataFrame:
    """Pack cells into checkpointed arrays for reuse by `validate_warps` and `difference_images`."""
    return pack_and_checkpoint(_with_flat_index(pixels, sky), WARP_KEYS)


def difference_images(
    pixels: DataFrame,
    warps: StagedTable,
    sky: SkyMap,
    matching: KernelMatchConfig = KernelMatchConfig(),
    side: int = SQUARE_SIDE,
    fan_in: int = FAN_IN,
) -> DifferenceResult:
    """Subtract the PSF-matched template from each warp returned by `select_contributing_warps`.

    A pixel is *usable* if it is a clean inner pixel and the template covers its whole kernel
    footprint; all other pixels are null. Each tile reports its usable pixels as `n_usable` and those
    above the SNR threshold as `n_changed`. Regions covered by only one visit have no template and
    produce no output.
    """
    tiling = PatchTiling(sky, side)
    padded_side = tiling.side + 2 * matching.radius
    samples = checkpoint(_collect_tile_samples(pixels, warps, tiling, matching.radius))
    offsets = matching.offsets(padded_side)

    def subtract_template(pair: tuple, shape: tuple, kernel: np.ndarray) -> tuple:
        batches = (
            pair.usable[i : i + EQUATION_BATCH_SIZE]
            for i in range(0, len(pair.usable), EQUATION_BATCH_SIZE)
        )
        convolved = [
            kernel @ pair.template.take(offsets[:, None] + batch) for batch in batches
        ]
        diff = pair.v - np.concatenate(convolved)
        planes, (y, x) = np.full((2, *shape), np.nan), divmod(pair.usable, padded_side)
        planes[:, y - matching.radius, x - matching.radius] = diff, (
            snr := diff / pair.noise
        )
        n_changed = np.count_nonzero(np.abs(snr) > matching.threshold)
        return (sky.outer_size, sky.outer_size), len(diff), n_changed, *planes, kernel

    def fit_and_subtract(pair: _Pair, shape: tuple) -> tuple:
        return subtract_template(
            pair, shape, _fit_single_tile_kernel(pair, padded_side, matching)
        )

    # With one tile per patch, a tile holds all of a warp's equations and can be solved locally.
    if tiling.per_patch == 1:
        tiles = _map_template_pairs(
            samples, tiling, matching, fan_in, fit_and_subtract, DIFFERENCE_SCHEMA
        )
        return DifferenceResult(
            tiles, extract_warp_kernels(tiles).select(*WARP_KEYS, "kernel")
        )

    def append_qr_factor(pair: _Pair, _: tuple) -> tuple:
        return *pair, _factor(pair, padded_side, matching)

    def solve_warp_kernel(rows: Iterable[tuple]) -> Iterator[tuple]:
        yield (_solve_kernel([row.factor for row in rows], matching),)

    output_schema = f"{PAIR_SCHEMA}, factor array<double>"
    pairs = _map_template_pairs(
        samples, tiling, matching, fan_in, append_qr_factor, output_schema
    )
    pairs = scratch_table(pairs, "templates")
    factors = pairs.select(*WARP_KEYS, "origin", "factor")
    kernels = stage(
        map_groups(
            factors, WARP_KEYS, solve_warp_kernel, "kernel array<double>", ["origin"]
        )
    )
    joined = pairs.drop("factor").join(
        broadcast_if_small(kernels.table, kernels.rows, len(offsets)), WARP_KEYS
    )
    key_columns = [*WARP_KEYS, "origin", "shape"]
    tiles = map_rows(
        joined,
        lambda p: [subtract_template(p, p.shape, p.kernel)],
        DIFFERENCE_SCHEMA,
        key_columns,
    )
    return DifferenceResult(tiles, kernels.table)


def extract_warp_kernels(tiles: DataFrame) -> DataFrame:
    """Aggregate difference tiles into each warp's `kernel` and total `n_usable` and `n_changed`."""
    counts = (F.sum(name).alias(name) for name in ("n_usable", "n_changed"))
    return tiles.groupBy(*WARP_KEYS).agg(first("kernel").alias("kernel"), *counts)


def explode_difference_pixels(
    tiles: DataFrame, sky: SkyMap, matching: KernelMatchConfig = KernelMatchConfig()
) -> DataFrame:
    """Return one row per usable pixel on the sky grid, with `diff`, `snr` and a `changed` flag."""
    cells = to_cells(tiles, WARP_KEYS, YX, diff="diff", snr="snr").where(
        "diff IS NOT NULL"
    )
    changed = (F.abs("snr") > matching.threshold).alias("changed")
    return stitch_patches(cells, sky).select(
        "visit", "grid_x", "grid_y", "diff", "snr", changed
    )


def _with_flat_index(pixels: DataFrame, sky: SkyMap) -> DataFrame:
    """Add `place`: the flat index within the patch for clean inner cells, and -1 otherwise."""
    flat_index = when(
        is_clean() & is_inner(sky), expr(f"int(y * {sky.outer_size} + x)")
    )
    return pixels.select(
        *WARP_KEYS, flat_index.otherwise(-1).alias("place"), "v", clean_variance()
    )


def _collect_tile_samples(
    pixels: DataFrame, warps: StagedTable, tiling: PatchTiling, halo: int
) -> DataFrame:
    """Split each warp's clean samples into per-tile arrays, with the warp's weight and scale.

    Pixels are packed first, so if the warps table is too large to broadcast the join shuffles only
    arrays. `is_own` marks tiles in the warp's own patch; other tiles only receive halo samples.
    """
    sky = tiling.sky

    def split_into_tiles(warp: tuple) -> Iterator[tuple]:
        if not (is_valid := warp.place >= 0).any():
            return
        y, x = divmod(warp.place[is_valid], sky.outer_size)
        v = warp.v[is_valid]
        variance = warp.variance[is_valid]
        left, top = (
            patch * sky.patch_size - sky.border for patch in (warp.px, warp.py)
        )
        for *tile, selected, position in tiling.deal(x + left, y + top, halo):
            is_own = [index // tiling.per_patch for index in tile] == [warp.px, warp.py]
            yield *tile, is_own, position, v[selected], variance[selected]

    if not is_packed_by_warp(pixels):
        pixels = pack_by_key(
            _with_flat_index(pixels, sky).where("place >= 0"), WARP_KEYS
        )
    warp_factors = broadcast_if_small(
        warps.table.select(*WARP_KEYS, "weight", "scale"), warps.rows
    )
    packed_warps = lookup(pixels, warp_factors, WARP_KEYS)
    plane_schema = plane_ddl(packed_warps, ["v", "variance"])
    output_schema = (
        f"tile_x int, tile_y int, is_own boolean, position array<int>, {plane_schema}"
    )
    return map_rows(
        packed_warps, split_into_tiles, output_schema, ["visit", "weight", "scale"]
    )


def _map_template_pairs(
    samples: DataFrame,
    tiling: PatchTiling,
    matching: KernelMatchConfig,
    fan_in: int,
    finish: Callable[["_Pair", tuple], tuple],
    returns: str,
) -> DataFrame:
    """Call `finish(pair, shape)` for each warp tile that has usable pixels.

    Each output row holds the warp keys and the tile's bounding box, followed by the result.
    """
    padded_side = tiling.side + 2 * matching.radius

    def add_visit(sums: _Sums, visit: tuple) -> _Sums:
        return sums.merge(_Sums.of(visit, padded_side))

    sums_schema = "n_visits array<int>, largest array<double>, rest array<double>"
    coadd_agg = Aggregate(_Sums, add_visit, _Sums.merge, tuple, sums_schema)

    def process_visits(
        tile: tuple, sums: _Sums, visits: Iterable[tuple]
    ) -> Iterator[tuple]:
        patch, origin, shape = tiling.box(tile.tile_x, tile.tile_y)
        core_mask = np.zeros((padded_side, padded_side), bool)
        trim_halo(core_mask, matching.radius)[: shape[0], : shape[1]] = True
        for visit in (
            visit for visit in visits if core_mask.take(visit.position).any()
        ):
            if (
                pair := _pair_with_template(visit, sums, shape, padded_side, matching)
            ) is not None:
                yield visit.visit, *patch, origin, shape, *finish(pair, shape)

    def process_tile(group: Iterable[tuple]) -> Iterator[tuple]:
        group = list(group)
        visits = [_Visit.of(rows) for _, rows in groupby(group, attrgetter("visit"))]
        return process_visits(group[0], coadd_agg.state_of(visits), visits)

    def process_split(summary: tuple, visits: Iterable[tuple]) -> Iterator[tuple]:
        sums = _Sums(
            summary.n_visits,
            summary.largest.reshape(3, -1),
            summary.rest.reshape(3, -1),
        )
        return process_visits(summary, sums, visits)

    # Tiles with only halo samples or a single visit produce no output; drop them before the shuffle.
    agg_exprs = expr("count(DISTINCT visit) AS count"), expr("any(is_own) AS has_warp")
    visit_counts = stage(
        samples.groupBy(*TILE_KEYS).agg(*agg_exprs).where("has_warp AND count > 1")
    )
    visits_per_task = min(fan_in, max(GROUP_VALUES // padded_side**2, 1))
    hot_key_splits, max_depth = compute_hot_key_splits(
        visit_counts.table.drop("has_warp"), visits_per_task
    )
    cold_keys = broadcast_if_small(
        visit_counts.table.where(col("count") <= visits_per_task).select(*TILE_KEYS),
        visit_counts.rows,
    )
    cold_samples, hot_samples = (
        samples.join(keys, TILE_KEYS, "left_semi")
        for keys in (cold_keys, hot_key_splits)
    )
    visits = map_groups(
        hot_samples,
        [*TILE_KEYS, "visit"],
        lambda rows: [_Visit.of(rows)[1:]],
        SAMPLES_SCHEMA,
    )
    visits = checkpoint(visits)
    totals = aggregate_groups(visits, TILE_KEYS, coadd_agg, max_depth, fan_in)

    returns = f"visit bigint, px int, py int, {BOX_SCHEMA}, {returns}"
    hot_results = map_groups_with_summary(
        visits, totals, TILE_KEYS, process_split, returns, hot_key_splits, ["visit"]
    )
    return hot_results.union(
        map_groups(cold_samples, TILE_KEYS, process_tile, returns, ["visit"])
    ).drop(*TILE_KEYS)


class _Visit(NamedTuple):
    """A visit's scaled clean samples in a tile and its halo, each with its warp's weight."""

    visit: int
    position: np.ndarray
    v: np.ndarray
    variance: np.ndarray
    weight: np.ndarray

    @staticmethod
    def of(rows: Iterable[tuple]) -> "_Visit":
        get_fields = attrgetter("visit", "weight", "scale", "position", "v", "variance")
        visits, weights, scales, *arrays = zip(*map(get_fields, rows), strict=True)
        weight, scale = np.array([weights, scales]).repeat(
            list(map(len, arrays[0])), axis=1
        )
        position, v, variance = map(np.concatenate, arrays)
        return _Visit(visits[0], position, scale * v, scale * scale * variance, weight)


class _Sums(NamedTuple):
    """Per-pixel visit count and sums of weights, weighted values and weighted variances.

    Each sum stores its `largest` term separately from the `rest`. This avoids catastrophic
    cancellation when subtracting a visit that dominates the sum, such as one with a cosmic ray hit.
    """

    n_visits: np.ndarray | int = 0
    largest: np.ndarray | float = 0.0
    rest: np.ndarray | float = 0.0

    @staticmethod
    def of(visit: tuple, side: int) -> "_Sums":
        counts = np.zeros(side * side, np.int32)
        terms = np.zeros((3, side * side))
        counts[visit.position], weight = 1, visit.weight
        terms[:, visit.position] = (
            weight,
            weight * visit.v,
            weight * weight * visit.variance,
        )
        return _Sums(counts, terms)

    def merge(self, other: "_Sums") -> "_Sums":
        other_is_larger = np.abs(other.largest) > np.abs(self.largest)
        rest = (
            self.rest
            + other.rest
            + np.where(other_is_larger, self.largest, other.largest)
        )
        largest = np.where(other_is_larger, other.largest, self.largest)
        return _Sums(self.n_visits + other.n_visits, largest, rest)

    def coadd_without(self, excluded: "_Sums") -> tuple[np.ndarray, np.ndarray]:
        """Return the leave-one-out coadd and its variance, NaN where no other visit contributes."""
        remainder = self.largest + (self.rest - excluded.largest)
        weight, flux, variance_sum = np.where(
            excluded.largest == self.largest, self.rest, remainder
        )
        weight[self.n_visits == excluded.n_visits] = np.nan
        return flux / weight, variance_sum / (weight * weight)


class _Pair(NamedTuple):
    """Flat indices, values and noise of a tile's usable pixels, and its template including the halo."""

    usable: np.ndarray
    v: np.ndarray
    noise: np.ndarray
    template: np.ndarray


def _pair_with_template(
    visit: tuple, sums: _Sums, shape: tuple, side: int, matching: KernelMatchConfig
) -> _Pair | None:
    template, variance = sums.coadd_without(_Sums.of(visit, side))
    taps, (n_rows, n_cols) = np.ones(2 * matching.radius + 1, np.int32), shape
    nan_counts = separable_sum(
        np.isnan(template).reshape(side, side).astype(np.int32), taps
    )
    covered = np.zeros((side, side), bool)
    trim_halo(covered, matching.radius)[:n_rows, :n_cols] = (
        nan_counts[:n_rows, :n_cols] == 0
    )
    selected = np.flatnonzero(covered.ravel()[visit.position])
    if not selected.size:
        return None
    # Sort by position so that floating-point sums do not depend on the input order.
    selected = selected[np.argsort(visit.position[selected])]
    usable = visit.position[selected]
    noise = np.sqrt(visit.variance[selected] + variance[usable])
    return _Pair(usable, visit.v[selected], noise, template)


def _factor(pair: _Pair, side: int, matching: KernelMatchConfig) -> np.ndarray:
    """Return the QR factor R of a tile's equations for the kernel's deviation from the identity.

    R factors can be merged like normal equations, but avoid squaring the condition number, which
    matters near bright stars.
    """
    factor = np.empty((0, len(matching.offsets(side)) + 1))
    for equations in _iter_equation_blocks(pair, side, matching):
        factor = np.linalg.qr(np.vstack([factor, equations]), "r")
    return factor


def _iter_equation_blocks(
    pair: _Pair, side: int, matching: KernelMatchConfig
) -> Iterator[np.ndarray]:
    """Yield blocks with one row per pixel: its template values and residual, divided by its noise."""
    offsets = np.append(matching.offsets(side), 0)[:, None]
    for start in range(0, len(pair.usable), EQUATION_BATCH_SIZE):
        usable, v, noise = (
            column[start : start + EQUATION_BATCH_SIZE] for column in pair[:3]
        )
        columns = pair.template.take(offsets + usable)
        columns[-1] = v - columns[-1]
        columns /= noise
        yield columns.T


def _fit_single_tile_kernel(
    pair: _Pair, side: int, matching: KernelMatchConfig
) -> np.ndarray:
    """Fit the kernel of a warp that consists of a single tile.

    Normal equations are much cheaper than QR factorization. Regularization bounds their condition
    number by trace / stiffness, so only tiles with very bright pixels fall back to QR.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        gram = sum(
            block.T @ block for block in _iter_equation_blocks(pair, side, matching)
        )
    if not gram.trace() <= MAX_CONDITION_NUMBER * matching.stiffness:
        return _solve_kernel([_factor(pair, side, matching)], matching)
    identity = np.eye(n := len(gram) - 1)
    delta = np.linalg.solve(gram[:n, :n] + matching.stiffness * identity, gram[:n, n])
    return delta + identity[n // 2]


def _solve_kernel(factors: list[np.ndarray], matching: KernelMatchConfig) -> np.ndarray:
    n = (2 * matching.radius + 1) ** 2
    penalty = np.sqrt(matching.stiffness) * np.eye(n, n + 1)
    r_factor = np.linalg.qr(
        np.vstack([np.concatenate(factors).reshape(-1, n + 1), penalty]), "r"
    )
    return np.linalg.solve(r_factor[:n, :n], r_factor[:n, n]) + (np.arange(n) == n // 2)
