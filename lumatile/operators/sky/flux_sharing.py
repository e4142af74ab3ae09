"""Deblending that apportions each pixel's flux among the peaks of its source.

Every peak gets a Gaussian template with the width of the coadd PSF. The template amplitudes are
fitted to the source by non-negative least squares (NNLS), and each pixel's flux is split in
proportion to the fitted templates at that pixel.

Nearly every source is fitted in a single call. Very large sources are partitioned into square cells
and fitted by block coordinate descent: the peaks in and around a cell are fitted with all others
held fixed, and cells too far apart to interact are fitted in parallel. The problem is convex, so
this converges to the same amplitudes, and no task ever holds more than one cell and its halo.
"""

from collections.abc import Iterator
from itertools import cycle, islice, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    count_if,
    expr,
    sort_array,
    sqrt,
    struct,
)

from lumatile.model import PATCH, SkyMap
from lumatile.operators.arrow import map_rows
from lumatile.operators.sky.deblending import GRID_KEYS, with_nearest_child
from lumatile.operators.sky.detection import BRIGHTEST_PIXEL_EXPR
from lumatile.operators.staging import StagedTable, checkpoint, skew_aware_join, stage

CELL_KEYS = ["source_id", "cell_x", "cell_y"]
# Per source: cell grid origin, last cell index, cell size, and template variance and radius.
FRAME_COLUMNS = ["left", "top", "last_x", "last_y", "side", "q", "reach"]
CHECKERBOARD_COLOURS = list(product((0, 1), repeat=2))
# A template is below 1e-17 at 9 sigma, and below 1e-158 at three times that distance.
TEMPLATE_RADIUS_SIGMAS = 9
# A pixel where the fitted templates sum to less than this is assigned to its nearest peak.
MIN_MODEL_VALUE = 1e-100
# A source is fitted without splitting if its pixel count times its peak count is at most this.
MAX_UNSPLIT_ENTRIES = 1 << 20
# A cell has converged if the squared norm of its model update, relative to the model, is below this.
CONVERGENCE_TOLERANCE = 1e-18
MAX_ITERATIONS = 2000
MAX_BATCH_ENTRIES = 1 << 20


def apportion_flux(
    footprints: DataFrame,
    kernels: DataFrame,
    sky: SkyMap,
    max_unsplit_entries: int = MAX_UNSPLIT_ENTRIES,
) -> DataFrame:
    """Return one child per peak from `detect_footprints`, with its `flux` and `flux_err`.

    `kernels` is the output of `coadd_psf`. A source's templates use the second moment of the kernel
    in the patch of its brightest pixel, defaulting to 1. Child fluxes sum to the source's flux.
    """
    pixels = checkpoint(
        footprints.select("source_id", *GRID_KEYS, "v", "variance", "is_peak")
    )
    sources = stage(
        _build_source_frames(pixels, kernels, sky, max_unsplit_entries),
        blends=expr("count_if(n_children > 1)"),
        cut=expr("count_if(n_children > 1 AND last_x + last_y > 0)"),
    )
    blends = sources.table.where("n_children > 1").select(
        "source_id", "n_children", "load", *FRAME_COLUMNS
    )
    blends = StagedTable(blends, sources.metrics["blends"], {})
    blend_pixels = skew_aware_join(pixels, blends, ["source_id"], GRID_KEYS)
    cells = _group_by_cell(
        blend_pixels,
        2,
        ["grid_x", "grid_y", "v", "variance"],
        "n_children",
        *FRAME_COLUMNS,
    )
    cells = cells.where("n_own > 0")
    peaks = blend_pixels.where("is_peak").selectExpr(
        "source_id", *GRID_KEYS, *FRAME_COLUMNS, "0D AS amplitude"
    )
    if sources.metrics["cut"]:
        cells = checkpoint(cells)
        is_split = expr("last_x + last_y > 0")
        peaks = peaks.where(~is_split).unionByName(
            _fit_until_converged(cells.where(is_split), peaks.where(is_split))
        )

    schema = "grid_x int, grid_y int, is_peak boolean, v double, variance double"
    cell_fluxes = map_rows(
        _join_peaks(cells, peaks),
        _apportion_cell_flux,
        schema,
        ["source_id", "n_children"],
    )
    cell_fluxes = stage(cell_fluxes, left_over=expr("count_if(NOT is_peak)"))
    child_id_template = f"bigint({{0}}grid_y) * {sky.size} + {{0}}grid_x AS child_id"
    if cell_fluxes.metrics["left_over"]:
        sums = (F.sum(name).alias(name) for name in ("v", "variance"))
        child_fluxes = cell_fluxes.table.groupBy(
            "source_id", *GRID_KEYS, "is_peak"
        ).agg(*sums)
        child_fluxes = with_nearest_child(child_fluxes, sky, ["v", "variance"])
    else:
        child_fluxes = cell_fluxes.table.selectExpr("*", child_id_template.format(""))

    columns = ["child_id", "source_id", "n_children", "v", "variance"]
    unblended = sources.table.where("n_children = 1").selectExpr(
        "*", child_id_template.format("a_peak.")
    )
    children = (
        child_fluxes.select(*columns)
        .union(unblended.select(*columns))
        .groupBy(*columns[:3])
    )
    return children.agg(
        F.sum("v").alias("flux"), sqrt(F.sum("variance")).alias("flux_err")
    )


def solve_nnls(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Find the a >= 0 that minimizes a'Ga - 2m'a by block principal pivoting. Runs on executors.

    All infeasible variables are exchanged at once while that reduces their count. Otherwise only
    the last one is exchanged, which guarantees termination (Judice and Pires 1994).
    """
    n, scale = len(moments), np.sqrt(gram.diagonal())
    gram = gram / scale / scale[:, None] + 1e-14 * np.eye(n)
    moments = moments / scale
    is_free = moments > 0
    min_infeasible = n + 1
    n_stalled = 0
    while True:
        amplitudes = np.zeros(n)
        amplitudes[is_free] = np.linalg.solve(
            gram[np.ix_(is_free, is_free)], moments[is_free]
        )
        # The tolerance grows while no progress is made, so rounding errors cannot cause endless cycling.
        tolerance = (
            1e-13
            * 2 ** (n_stalled // (n + 4))
            * (gram @ np.abs(amplitudes) + np.abs(moments))
        )
        has_negative_gradient = moments - gram @ amplitudes > tolerance
        infeasible = np.flatnonzero(
            np.where(is_free, amplitudes < 0, has_negative_gradient)
        )
        if not infeasible.size:
            return amplitudes / scale
        min_infeasible, n_stalled = (
            (infeasible.size, 0)
            if infeasible.size < min_infeasible
            else (min_infeasible, n_stalled + 1)
        )
        is_free[infeasible if n_stalled <= 3 else infeasible[-1]] ^= True


def _build_source_frames(
    pixels: DataFrame, kernels: DataFrame, sky: SkyMap, max_unsplit_entries: int
) -> DataFrame:
    """Return one row per source with its totals, template parameters and cell grid."""
    aggregates = [
        "int(count_if(is_peak)) AS n_children",
        "count(*) AS load",
        "sum(v) AS v",
        "sum(variance) AS variance",
        "min(if(is_peak, struct(grid_x, grid_y), NULL)) AS a_peak",
        f"{BRIGHTEST_PIXEL_EXPR} AS brightest",
        "min(grid_x) AS left",
        "min(grid_y) AS top",
        *(f"max(grid_{axis}) - min(grid_{axis}) AS span_{axis}" for axis in "xy"),
    ]
    patch_exprs = [
        f"int(brightest.grid_{axis} div {sky.patch_size}) AS p{axis}" for axis in "xy"
    ]
    psf_moments = kernels.groupBy(*PATCH).agg(
        expr("nullif(sum(kernel_v * dx * dx), 0D) AS q")
    )
    fits_in_one_cell = f"double(load) * n_children <= {max_unsplit_entries}"
    return (
        pixels.groupBy("source_id")
        .agg(*map(expr, aggregates))
        .selectExpr("*", *patch_exprs)
        .join(psf_moments, PATCH, "left")
        .fillna(1.0, ["q"])
        .selectExpr(
            "*", f"int(ceil({TEMPLATE_RADIUS_SIGMAS} * sqrt(greatest(q, 1D)))) AS reach"
        )
        .selectExpr(
            "*",
            f"if({fits_in_one_cell}, greatest(span_x, span_y) + 1, 4 * reach) AS side",
        )
        .selectExpr("*", *(f"span_{axis} div side AS last_{axis}" for axis in "xy"))
    )


def _group_by_cell(
    df: DataFrame, halo_radii: int, listed: list[str], *extra_keys: str
) -> DataFrame:
    """Collect the rows within `halo_radii` template radii of each cell; `n_own` counts those inside it."""
    in_cell_conditions = []
    for axis, start in zip("xy", ("left", "top"), strict=True):
        first = f"greatest(grid_{axis} - {start} - {halo_radii} * reach, 0) div side"
        last = f"least((grid_{axis} - {start} + {halo_radii} * reach) div side, last_{axis})"
        df = df.selectExpr("*", f"explode(sequence({first}, {last})) AS cell_{axis}")
        in_cell_conditions.append(f"(grid_{axis} - {start}) div side = cell_{axis}")
    cells = df.groupBy(*CELL_KEYS, *extra_keys).agg(
        sort_array(collect_list(struct(*listed))).alias("entries"),
        expr(f"count_if({' AND '.join(in_cell_conditions)}) AS n_own"),
    )
    return cells.select(
        *CELL_KEYS, *extra_keys, "n_own", *(f"entries.{name}" for name in listed)
    )


def _join_peaks(cells: DataFrame, peaks: DataFrame) -> DataFrame:
    nearby_peaks = _group_by_cell(peaks, 3, [*GRID_KEYS, "amplitude"]).drop("n_own")
    peak_columns = ["peak_x", "peak_y", "amplitude"]
    joined = cells.join(
        nearby_peaks.toDF(*CELL_KEYS, *peak_columns).hint("merge"), CELL_KEYS, "left"
    )
    return joined.withColumns({name: coalesce(name, array()) for name in peak_columns})


def _fit_until_converged(cells: DataFrame, peaks: DataFrame) -> DataFrame:
    """Fit cells in four-colour checkerboard order, one colour per iteration, until convergence."""

    def refit_cell(cell):
        is_free, amplitudes, changed = _fit_cell(cell)
        positions = zip(
            cell.peak_x[is_free].tolist(), cell.peak_y[is_free].tolist(), strict=True
        )
        return (
            (*position, fitted, changed)
            for position, fitted in zip(positions, amplitudes[is_free])
        )

    schema = "grid_x int, grid_y int, fitted double, moved boolean"
    n_unchanged = 0
    cells, columns = checkpoint(cells), peaks.columns
    for x, y in islice(cycle(CHECKERBOARD_COLOURS), MAX_ITERATIONS):
        active_cells = _join_peaks(
            cells.where(f"cell_x % 2 = {x} AND cell_y % 2 = {y}"), peaks
        )
        fits = map_rows(active_cells, refit_cell, schema, ["source_id"])
        updated = peaks.join(fits, ["source_id", *GRID_KEYS], "left")
        updated = stage(updated, moved=count_if("moved"))
        latest_amplitude = coalesce("fitted", "amplitude")
        peaks = updated.table.withColumn("amplitude", latest_amplitude).select(columns)
        n_unchanged = 0 if updated.metrics["moved"] else n_unchanged + 1
        if n_unchanged == len(CHECKERBOARD_COLOURS):
            return peaks
    raise ArithmeticError(
        f"the amplitudes of a source did not settle in {MAX_ITERATIONS} steps"
    )


def _fit_cell(cell: tuple) -> tuple[np.ndarray, np.ndarray, bool]:
    """Fit the peaks within one template radius of a cell; return their mask, all amplitudes and a changed flag."""
    is_free = _is_within_cell(cell, cell.peak_x, cell.peak_y, cell.reach)
    amplitudes = cell.amplitude.copy()
    gram, moments = 0, 0
    for batch, templates in _iter_template_batches(cell, np.arange(len(cell.v))):
        weighted = templates[:, is_free].T / cell.variance[batch]
        gram += weighted @ templates[:, is_free]
        moments += weighted @ (
            cell.v[batch] - templates[:, ~is_free] @ amplitudes[~is_free]
        )
    fitted = solve_nnls(gram, moments)
    delta, amplitudes[is_free] = fitted - amplitudes[is_free], fitted
    return (
        is_free,
        amplitudes,
        bool(
            delta @ gram @ delta > CONVERGENCE_TOLERANCE * (1 + fitted @ gram @ fitted)
        ),
    )


def _apportion_cell_flux(cell: tuple) -> Iterator[tuple]:
    """Yield a cell's unassigned pixels, then each peak's share of the other pixels inside the cell."""
    amplitudes = cell.amplitude if cell.last_x or cell.last_y else _fit_cell(cell)[1]
    flux, flux_variance = np.zeros((2, len(amplitudes)))
    inner_indices = np.flatnonzero(_is_within_cell(cell, cell.grid_x, cell.grid_y, 0))
    for batch, templates in _iter_template_batches(cell, inner_indices):
        models = templates * amplitudes
        is_modelled = (total := models.sum(axis=1)) >= MIN_MODEL_VALUE
        fractions = models[is_modelled] / total[is_modelled, None]
        flux += cell.v[batch[is_modelled]] @ fractions
        flux_variance += cell.variance[batch[is_modelled]] @ fractions**2
        for i in batch[~is_modelled]:
            yield cell.grid_x[i], cell.grid_y[i], False, cell.v[i], cell.variance[i]
    for x, y, v, variance in zip(
        cell.peak_x, cell.peak_y, flux, flux_variance, strict=True
    ):
        yield x, y, True, v, variance


def _iter_template_batches(
    cell: tuple, pixel_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of pixel indices, with every peak's template evaluated at those pixels."""
    batch_size = 1 + MAX_BATCH_ENTRIES // (1 + len(cell.peak_x))
    for batch in np.split(
        pixel_indices, range(batch_size, len(pixel_indices), batch_size)
    ):
        dx = np.subtract.outer(cell.grid_x[batch], cell.peak_x, dtype=float)
        dy = np.subtract.outer(cell.grid_y[batch], cell.peak_y, dtype=float)
        with np.errstate(over="ignore"):
            yield batch, np.exp((dx * dx + dy * dy) / (-2 * cell.q))


def _is_within_cell(
    cell: tuple, x: np.ndarray, y: np.ndarray, margin: int
) -> np.ndarray:
    x = x - cell.left - cell.cell_x * cell.side
    y = y - cell.top - cell.cell_y * cell.side
    return (np.minimum(x, y) >= -margin) & (np.maximum(x, y) < cell.side + margin)
