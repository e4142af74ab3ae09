"""Fit one sky offset per exposure so that exposures agree wherever they overlap.

The offsets minimize the squared deviations of all samples from their sky pixel's mean. This is a
linear system on the overlap graph. In a deep field that graph has an edge for every pair of
exposures, so it is never materialized. After one pass over the pixel values, only each exposure's
run-length encoded footprint is needed.

Connected components up to a size limit are solved directly. Larger ones are solved together by the
conjugate gradient method, where each iteration scatters the trial offsets over the runs and gathers
the per-pixel means. Only two scalars per iteration are collected to the driver.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, expr, stddev_pop

from lumatile.model import COADD_ZERO_POINT, EXPOSURE, NOT_CLEAN_MASK, SkyMap
from lumatile.operators.aggregates import (
    FAN_IN,
    Aggregate,
    aggregate_groups,
    compute_hot_key_splits,
    map_groups_with_summary,
)
from lumatile.operators.arrow import BATCH_BYTES, map_groups, map_rows
from lumatile.operators.cells import number_rows
from lumatile.operators.components import connected_components
from lumatile.operators.groups import SaltedGroups
from lumatile.operators.sky.exposures import planes_of
from lumatile.operators.sky.patches import PatchTiling
from lumatile.operators.staging import (
    checkpoint,
    broadcast_if_small,
    scratch_table,
    stage,
)
from lumatile.operators.tiles import SQUARE_SIDE, is_in_runs, encode_runs

log = logging.getLogger(__name__)

TILE_KEYS = ["tile_x", "tile_y"]
MAX_BATCH_ENTRIES = 1 << 22


@dataclass(frozen=True)
class SkySolverConfig:
    """Solver settings that control how the work is partitioned; the offsets do not depend on them.

    Components of up to `direct_size` exposures are solved directly. Larger ones are solved
    iteratively until the relative residual reaches `tolerance`.
    """

    direct_size: int = 2048
    tolerance: float = 1e-11
    side: int = SQUARE_SIDE
    fan_in: int = FAN_IN


def match_sky_levels(
    warps: DataFrame,
    sky: SkyMap,
    zero_point: float = COADD_ZERO_POINT,
    solver: SkySolverConfig = SkySolverConfig(),
) -> DataFrame:
    """Compute `sky_offset` for every exposure with a clean inner pixel in the output of `warp`.

    Offsets are on the common zero point and should be subtracted. `n_shared` counts the samples on
    pixels that another exposure also covers. Overlapping exposures form connected components, each
    identified by its first exposure (group_visit, group_ccd). Offsets sum to 0 within a component.
    """
    tiling = PatchTiling(sky, solver.side)
    samples = scratch_table(
        _collect_tile_samples(warps, tiling, zero_point), "sky-samples"
    )
    nodes = stage(
        number_rows(samples.select(*EXPOSURE).distinct(), [], EXPOSURE, "node").table
    )
    samples = samples.join(nodes.side(), EXPOSURE).drop(*EXPOSURE)
    overlap_op = _OverlapOperator(
        tiling,
        solver,
        *compute_hot_key_splits(samples.groupBy(*TILE_KEYS).count(), solver.fan_in),
    )

    partial_terms = checkpoint(overlap_op.compare(samples))
    roots = connected_components(partial_terms.selectExpr("node", "explode(partners)"))
    sum_exprs = (F.sum(name).alias(name) for name in ("excess", "diagonal", "n_shared"))
    equations = (
        partial_terms.groupBy("node").agg(*sum_exprs).join(roots.side(), "node", "left")
    )
    equations = checkpoint(equations.withColumn("root", coalesce("root", "node")))
    component_aggs = {
        "size": count("*"),
        "drift": avg("excess"),
        "unit": stddev_pop("excess"),
    }
    is_large = col("size") > solver.direct_size
    equations = stage(
        SaltedGroups(equations, ["root"], ["node"]).with_totals(**component_aggs),
        large=count_if(is_large),
    )

    def get_footprints(subset: DataFrame) -> DataFrame:
        members = broadcast_if_small(subset.select("node", "root"), equations.rows)
        return samples.select(*TILE_KEYS, "node", "runs").join(members, "node")

    small_df, large_df = (
        equations.table.where("unit > 0").where(condition)
        for condition in (~is_large, is_large)
    )
    offsets = _solve_directly(small_df, get_footprints(small_df))
    if equations.metrics["large"]:
        offsets = offsets.union(
            _solve_conjugate_gradient(
                large_df, checkpoint(get_footprints(large_df)), overlap_op
            )
        )

    # Join on node ID or salted keys to avoid skew from sending a whole component to one task.
    solved = equations.table.join(offsets, "node", "left").join(nodes.table, "node")
    groups = SaltedGroups(
        checkpoint(solved.fillna(0.0, ["offset"])), ["root"], ["node"]
    )
    root_exposures = nodes.table.toDF("group_visit", "group_ccd", "root")
    return groups.join(
        groups.summary(mean=avg("offset")).join(root_exposures, "root")
    ).selectExpr(
        *EXPOSURE, "group_visit", "group_ccd", "n_shared", "offset - mean AS sky_offset"
    )


def subtract_offsets(
    warps: DataFrame, offsets: DataFrame, zero_point: float = COADD_ZERO_POINT
) -> DataFrame:
    """Subtract each exposure's `sky_offset` from its warps, keeping their original zero points.

    Exposures without an offset are dropped, since their unmatched sky level would bias a coadd.
    """

    def subtract_offset(warp: tuple) -> Iterator[tuple]:
        yield (warp.image - warp.sky_offset * warp.flux_mag0 / zero_point,)

    with_offsets = warps.join(
        stage(offsets.select(*EXPOSURE, "sky_offset")).side(), EXPOSURE
    )
    passthrough_cols = [name for name in warps.columns if name != "image"]
    return map_rows(
        with_offsets, subtract_offset, "image array<double>", passthrough_cols
    ).select(*warps.columns)


def _collect_tile_samples(
    warps: DataFrame, tiling: PatchTiling, zero_point: float
) -> DataFrame:
    """Return the `runs` of clean pixels, their `values` and their `total` per exposure and tile."""

    def extract_samples(warp):
        scaled = (
            planes_of(warp).usable(NOT_CLEAN_MASK).image * zero_point / warp.flux_mag0
        )
        for tile_key, values in tiling.cut(warp, scaled):
            if (is_clean := ~np.isnan(values)).any():
                yield *tile_key, encode_runs(is_clean), values[is_clean], values[
                    is_clean
                ].sum()

    output_schema = (
        "tile_x int, tile_y int, runs array<int>, values array<double>, total double"
    )
    return map_rows(warps, extract_samples, output_schema, EXPOSURE)


def _make_pixel_sum_aggregate(size: int) -> Aggregate:
    """Build an aggregate of the sample count, sum and lowest node ID for each pixel of a tile.

    The state is a plain tuple, since a class from this package would be pickled with every state.
    """

    def initialize() -> tuple:
        return np.zeros(size, int), np.zeros(size), np.full(size, np.iinfo(int).max)

    def update(state: tuple, footprint: tuple) -> tuple:
        (depth, sums, min_node), indices = state, np.flatnonzero(
            is_in_runs(footprint.runs, np.arange(size))
        )
        depth[indices] += 1
        sums[indices] += footprint.values
        min_node[indices] = np.minimum(min_node[indices], footprint.node)
        return state

    def merge(state: tuple, other: tuple) -> tuple:
        return state[0] + other[0], state[1] + other[1], np.minimum(state[2], other[2])

    output_schema = "depth array<long>, sums array<double>, first array<long>"
    return Aggregate(initialize, update, merge, tuple, output_schema)


@dataclass(frozen=True)
class _OverlapOperator:
    """Matrix-free operator that sums over each pixel's exposures, then over each exposure's pixels."""

    tiling: PatchTiling
    solver: SkySolverConfig
    shares: DataFrame
    deepest: int

    def compare(self, samples: DataFrame) -> DataFrame:
        """Compute the per-tile terms of each exposure's equation.

        `excess` is the summed deviation of its samples from their pixel means, and `diagonal` is
        the derivative of `excess` with respect to its own offset. `partners` lists enough
        overlapping exposures to preserve the connectivity of the overlap graph.
        """

        def gather_terms(
            pixel_stats: tuple, footprints: Iterable[tuple]
        ) -> Iterator[tuple]:
            depth = np.maximum(pixel_stats.depth, 1)
            indices = np.arange(len(pixel_stats.depth))
            pixel_terms = np.array([pixel_stats.sums / depth, 1 - 1 / depth, depth > 1])
            for footprint in footprints:
                is_covered = is_in_runs(footprint.runs, indices)
                sum_of_means, diagonal, n_shared = pixel_terms[:, is_covered].sum(
                    axis=1
                )
                partners = np.unique(pixel_stats.first[is_covered])
                yield footprint.node, footprint.total - sum_of_means, diagonal, int(
                    n_shared
                ), partners

        aggregate = _make_pixel_sum_aggregate(self.tiling.side**2)
        output_schema = (
            "excess double, diagonal double, n_shared long, partners array<long>"
        )
        return self._there_and_back(samples, aggregate, gather_terms, output_schema)

    def excess_of(self, footprints: DataFrame) -> DataFrame:
        """Compute each exposure's `excess`, treating every exposure as constant at its `level`.

        The cost per exposure scales with its number of runs rather than pixels.
        """

        def scatter_deltas(deltas: np.ndarray, footprint: tuple) -> np.ndarray:
            deltas[:, footprint.runs[::2]] += [[1], [footprint.level]]
            deltas[:, footprint.runs[1::2]] -= [[1], [footprint.level]]
            return deltas

        def compute_prefix_sums(deltas: np.ndarray) -> tuple:
            depth, sums = deltas.cumsum(axis=1)
            return (np.append(0, np.cumsum(sums / np.maximum(depth, 1))),)

        def gather_excess(
            pixel_stats: tuple, tile_footprints: Iterable[tuple]
        ) -> Iterator[tuple]:
            for footprint in tile_footprints:
                cumulative_excess = (
                    footprint.level * footprint.runs
                    - pixel_stats.means_before[footprint.runs]
                )
                yield footprint.node, (
                    cumulative_excess[1::2] - cumulative_excess[::2]
                ).sum()

        state_shape = (2, self.tiling.side**2 + 1)
        stats_schema = "means_before array<double>"
        aggregate = Aggregate(
            lambda: np.zeros(state_shape),
            scatter_deltas,
            np.add,
            compute_prefix_sums,
            stats_schema,
        )
        partial_sums = self._there_and_back(
            footprints, aggregate, gather_excess, "excess double"
        )
        return partial_sums.groupBy("node").agg(F.sum("excess").alias("excess"))

    def _there_and_back(
        self, rows: DataFrame, aggregate: Aggregate, gather, returns: str
    ) -> DataFrame:
        pixel_stats = aggregate_groups(
            rows, TILE_KEYS, aggregate, self.deepest, self.solver.fan_in
        )
        footprints = rows.drop("values")
        returns = f"node long, {returns}"
        return map_groups_with_summary(
            footprints, pixel_stats, TILE_KEYS, gather, returns, self.shares, ["node"]
        )


def _solve_directly(equations: DataFrame, footprints: DataFrame) -> DataFrame:
    """Solve each component's linear system, assembled from dense per-tile blocks of overlap weights.

    A block is quadratic in the number of exposures on the tile, so it is shuffled in chunks of `rows`.
    """

    def compute_overlap_blocks(group: Iterator[tuple]) -> Iterator[tuple]:
        nodes, runs = zip(
            *((footprint.node, footprint.runs) for footprint in group), strict=True
        )
        # All pixels between consecutive run boundaries are covered by the same exposures.
        boundaries = np.unique(np.concatenate(runs))
        block = 0
        batch_size = max(MAX_BATCH_ENTRIES // len(nodes), 1)
        for start in range(0, len(boundaries) - 1, batch_size):
            batch = boundaries[start : start + batch_size + 1]
            coverage = np.array(
                [is_in_runs(node_runs, batch[:-1]) for node_runs in runs], float
            )
            block += (
                coverage
                * (np.diff(batch) / np.maximum(coverage.sum(axis=0), 1))
                @ coverage.T
            )
        nodes = np.array(nodes)
        chunk_size = max(BATCH_BYTES // block[0].nbytes, 1)
        for first_row in range(0, len(nodes), chunk_size):
            yield nodes[first_row : first_row + chunk_size], nodes, block[
                first_row : first_row + chunk_size
            ].copy()

    def solve_component(records: Iterator[tuple]) -> Iterator[tuple]:
        component = next(records)
        laplacian = np.zeros((len(component.nodes),) * 2)
        for chunk in records:
            rows, columns = (
                np.searchsorted(component.nodes, node_ids)
                for node_ids in (chunk.rows, chunk.nodes)
            )
            np.subtract.at(
                laplacian, np.ix_(rows, columns), chunk.block.reshape(len(rows), -1)
            )
        np.fill_diagonal(laplacian, 0)
        np.fill_diagonal(laplacian, -laplacian.sum(axis=1))
        # Only differences are determined, so fix the first offset at 0; the mean is subtracted later.
        offsets = np.append(0, np.linalg.solve(laplacian[1:, 1:], component.excess[1:]))
        return zip(component.nodes.tolist(), offsets.tolist(), strict=True)

    sorted_members = expr(
        "sort_array(collect_list(struct(node, excess - drift AS excess))) AS listed"
    )
    components = equations.groupBy("root").agg(sorted_members)
    components = components.selectExpr(
        "root", "listed.node AS nodes", "listed.excess AS excess"
    )
    block_schema = "rows array<long>, nodes array<long>, block array<double>"
    blocks = map_groups(
        footprints, ["root", *TILE_KEYS], compute_overlap_blocks, block_schema, ["node"]
    )
    solver_input = components.unionByName(blocks, allowMissingColumns=True)
    return map_groups(
        solver_input, ["root"], solve_component, "node long, offset double", TILE_KEYS
    ).drop("root")


def _solve_conjugate_gradient(
    equations: DataFrame, footprints: DataFrame, overlap_op: _OverlapOperator
) -> DataFrame:
    """Solve for the offsets by conjugate gradients with a Jacobi (diagonal) preconditioner.

    Each component's equations are first normalized by its `unit`, so one tolerance applies to all.
    An infinite diagonal entry fixes its first exposure at 0. Otherwise, rounding error would leave
    a part of the residual that no choice of offsets can remove.
    """
    norm_sq = expr("coalesce(sum(residual * residual / diagonal), 0D)")
    equations = equations.withColumn(
        "diagonal", expr("if(node = root, double('inf'), diagonal)")
    )
    constant_cols = ["node", "diagonal", "unit"]
    initial_exprs = "0D AS offset", "(excess - drift) / unit AS residual", "0D AS level"
    state = stage(equations.selectExpr(*constant_cols, *initial_exprs), power=norm_sq)
    beta = 0.0
    target_norm_sq = overlap_op.solver.tolerance**2 * state.metrics["power"]
    while (prev_norm_sq := state.metrics["power"]) > target_norm_sq:
        direction = col("residual") / col("diagonal") + beta * col("level")
        trial = state.table.withColumn("level", direction)
        directions = broadcast_if_small(trial.select("node", "level"), state.rows)
        matvec = trial.join(
            overlap_op.excess_of(footprints.join(directions, "node")), "node"
        )
        matvec = stage(matvec, curvature=expr("sum(level * excess)"))
        alpha = prev_norm_sq / matvec.metrics["curvature"]
        updated = matvec.table.select(
            *constant_cols,
            "level",
            (col("offset") + alpha * col("level")).alias("offset"),
            (col("residual") - alpha * col("excess")).alias("residual"),
        )
        state = stage(updated, power=norm_sq)
        beta = state.metrics["power"] / prev_norm_sq
        log.info(
            "sky offsets: residual power %.3g, goal %.3g",
            state.metrics["power"],
            target_norm_sq,
        )
    return state.table.selectExpr("node", "offset * unit AS offset")
