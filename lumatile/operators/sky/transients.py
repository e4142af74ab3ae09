"""Detect transient events in difference images and group them into variable objects.

An *event* is an 8-connected set of changed pixels in one visit. Each tile pre-aggregates its partial
events, so only those aggregates and the changed pixels on the tile's edge are shuffled. Events are
aggregated by peak pixel before being compared across visits, which keeps the cost from growing
quadratically with a field's depth.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct

from lumatile.model import PATCH, SkyMap
from lumatile.operators.arrow import map_rows
from lumatile.operators.components import connected_components
from lumatile.operators.groups import SaltedGroups
from lumatile.operators.sky.detection import (
    PRECEDING_NEIGHBOUR_OFFSETS,
    label_connected_components,
)
from lumatile.operators.sky.differencing import KernelMatchConfig
from lumatile.operators.staging import StagedTable, checkpoint

PEAK_KEYS = ["peak_x", "peak_y"]
SUM_COLUMNS = ["area", "gained", "lost", "variance", "moment_x", "moment_y"]
PARTIAL_EVENT_SCHEMA = f"""first bigint, {", ".join(f"{name} double" for name in SUM_COLUMNS)}, peak_x int, peak_y int,
           peak double, peak_snr double, rim_x array<int>, rim_y array<int>"""
NEIGHBOURHOOD_OFFSETS = tuple(product((-1, 0, 1), repeat=2))
N_EDGE_NEIGHBOURS = 4
# Event kinds that indicate a real change in the sky rather than an artefact.
REAL_EVENT_KINDS = ("brightened", "faded")


@dataclass(frozen=True)
class VettingConfig:
    """Thresholds for distinguishing artefacts from real changes in the sky.

    An echo is adjacent to an opposite-sign peak more than `echo_ratio` times as strong. A dipole's
    weaker lobe holds at least `lobe_share` of its absolute flux.
    """

    echo_ratio: float = 1.5
    lobe_share: float = 0.3

    def __post_init__(self):
        if self.echo_ratio < 1 or not 0 < self.lobe_share <= 0.5:
            raise ValueError(
                "echo_ratio must be at least 1, and lobe_share above 0 and up to 0.5"
            )


def find_events(
    tiles: DataFrame, sky: SkyMap, match_config: KernelMatchConfig = KernelMatchConfig()
) -> DataFrame:
    """Return one row per event in tiles produced by `difference_images` with the same `match_config`.

    `event_id` is the flat grid index of the event's first pixel. `gained` and `lost` are the absolute
    sums of its positive and negative pixels, and `flux` is their difference. The centroid is weighted
    by absolute pixel value. The peak is the most significant pixel (the first, if tied) and
    determines the event's patch.
    """

    def extract_partial_events(tile: tuple) -> Iterator[tuple]:
        diff, snr = tile.diff.reshape(tile.shape), tile.snr.reshape(tile.shape)
        rows, columns = np.nonzero(np.abs(snr) > match_config.threshold)
        roots, labels = np.unique(
            label_connected_components(rows, columns, tile.shape), return_inverse=True
        )
        top, left = (
            np.array([tile.py, tile.px]) * sky.patch_size - sky.border + tile.origin
        )
        y, x, diff, snr = (
            rows + top,
            columns + left,
            diff[rows, columns],
            snr[rows, columns],
        )

        lobes = (np.maximum(diff, 0), np.maximum(-diff, 0))
        weights = np.abs(diff)
        terms = (
            np.ones(len(labels)),
            *lobes,
            (diff / snr) ** 2,
            weights * x,
            weights * y,
        )
        sums = np.transpose([np.bincount(labels, term) for term in terms])
        is_edge = np.isin(rows, (0, tile.shape[0] - 1)) | np.isin(
            columns, (0, tile.shape[1] - 1)
        )
        indices_by_label = np.split(
            np.lexsort((-np.abs(snr), labels)), np.cumsum(np.bincount(labels))
        )
        for root, event_sums, indices in zip(
            roots, sums, indices_by_label[:-1], strict=True
        ):
            peak = (values[indices[0]] for values in (x, y, diff, snr))
            edge_indices = indices[is_edge[indices]]
            yield y[root] * sky.size + x[root], *event_sums, *peak, x[edge_indices], y[
                edge_indices
            ]

    changed_tiles = tiles.where("n_changed > 0").select(
        "visit", *PATCH, "origin", "shape", "diff", "snr"
    )
    partial_events = map_rows(
        changed_tiles, extract_partial_events, PARTIAL_EVENT_SCHEMA, ["visit"]
    )
    partial_events = checkpoint(
        partial_events.withColumn("label", struct("visit", "first"))
    )
    edge_pixels = partial_events.selectExpr(
        "visit", "label", "inline(arrays_zip(rim_x, rim_y)) AS (x, y)"
    )
    with_roots = partial_events.join(
        _merge_adjacent_labels(edge_pixels, ["visit"]).side(),
        expr("label = node"),
        "left",
    )

    events = with_roots.groupBy(
        "visit", coalesce("root.first", "first").alias("event_id")
    ).agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS),
        expr("min(struct(-abs(peak_snr), peak_y, peak_x, peak, peak_snr)) AS top"),
    )
    return events.selectExpr(
        *("visit", "event_id"),
        *(f"int(top.peak_{axis} div {sky.patch_size}) AS p{axis}" for axis in "xy"),
        *("int(area) AS area", "gained - lost AS flux", "sqrt(variance) AS flux_err"),
        *("gained", "lost"),
        *(f"moment_{axis} / (gained + lost) AS c{axis}" for axis in "xy"),
        *(f"top.{name}" for name in (*PEAK_KEYS, "peak", "peak_snr")),
    )


def vet_events(
    events: DataFrame,
    match_config: KernelMatchConfig = KernelMatchConfig(),
    vetting_config: VettingConfig = VettingConfig(),
) -> DataFrame:
    """Classify each event by adding a `kind` column, using the first rule that matches:

    * `echo`: any visit has a much stronger opposite-sign peak on or next to the event's peak. A
      source seen in only one visit contaminates the other visits' templates, so it appears
      inverted in their difference images.
    * `dipole`: it has both positive and negative lobes, typical of a moved or poorly matched star.
    * `spike`: its peak exceeds the sum of its other pixels, even if each missing edge neighbour is
      assumed to be just below the threshold. This is too sharp for the PSF and suggests a cosmic ray.
    * `brightened` or `faded`, according to the sign of its flux.
    """
    groups = SaltedGroups(checkpoint(events), PEAK_KEYS, ["visit"])
    peak_stats = checkpoint(groups.summary(high=F.max("peak"), low=F.min("peak")))
    neighbours = peak_stats.select(
        "high", "low", _explode_offsets(*PEAK_KEYS, NEIGHBOURHOOD_OFFSETS)
    )
    extrema = neighbours.groupBy(*PEAK_KEYS).agg(
        F.max("high").alias("high"), F.min("low").alias("low")
    )
    with_extrema = groups.join(
        peak_stats.select(*PEAK_KEYS, "salts").join(extrema, PEAK_KEYS)
    )

    abs_flux = "(gained + lost)"
    threshold_flux = f"{match_config.threshold}D * peak / peak_snr"
    max_undetected_flux = (
        f"greatest({N_EDGE_NEIGHBOURS} + 1 - area, 0) * {threshold_flux}"
    )
    kind_expr = f"""CASE WHEN if(peak > 0, -low, high) > {vetting_config.echo_ratio}D * abs(peak) THEN 'echo'
                    WHEN least(gained, lost) >= {vetting_config.lobe_share}D * {abs_flux} THEN 'dipole'
                    WHEN 2 * abs(peak) > {abs_flux} + {max_undetected_flux} THEN 'spike'
                    WHEN flux > 0 THEN 'brightened' ELSE 'faded' END AS kind"""
    return with_extrema.selectExpr(*events.columns, kind_expr)


def variable_objects(vetted_events: DataFrame, sky: SkyMap) -> DataFrame:
    """Group real events from all visits into objects when their peaks coincide or are adjacent.

    `object_id` is the flat grid index of the first peak pixel. The position is the mean of the event
    centroids, weighted by absolute flux. Objects detected in several visits are far more reliable
    than those detected in only one.
    """
    real_events = vetted_events.where(col("kind").isin(*REAL_EVENT_KINDS))
    real_events = checkpoint(
        real_events.selectExpr("*", f"peak_y * {sky.size}L + peak_x AS label")
    )
    groups = SaltedGroups(real_events, ["label"], ["visit"])
    peak_pixels = checkpoint(groups.summary(x=F.max("peak_x"), y=F.max("peak_y")))
    peak_roots = peak_pixels.join(
        _merge_adjacent_labels(peak_pixels, []).side(), expr("label = node")
    )
    with_roots = groups.join(peak_roots.select("label", "salts", "root"), "left")
    agg_exprs = [
        *(f"sum(abs(flux) * c{axis}) / sum(abs(flux)) AS c{axis}" for axis in "xy"),
        *("count(*) AS n_events", "count(DISTINCT visit) AS n_visits"),
        *("min(visit) AS first_visit", "max(visit) AS last_visit"),
        *(
            "min(flux) AS min_flux",
            "max(flux) AS max_flux",
            "max(abs(peak_snr)) AS max_snr",
        ),
    ]
    by_object = with_roots.groupBy(coalesce("root", "label").alias("object_id"))
    return by_object.agg(*map(expr, agg_exprs))


def _merge_adjacent_labels(pixels: DataFrame, group_keys: Sequence[str]) -> StagedTable:
    """Merge the `label`s of adjacent pixels (x, y) that have the same `group_keys` values."""
    shifted_coords = _explode_offsets("x", "y", PRECEDING_NEIGHBOUR_OFFSETS)
    neighbours = pixels.select(*group_keys, col("label").alias("other"), shifted_coords)
    return connected_components(
        pixels.join(neighbours, [*group_keys, "x", "y"]).select("label", "other")
    )


def _explode_offsets(
    x_col: str, y_col: str, offsets: Sequence[tuple[int, int]]
) -> Column:
    """Explode a row into one row per (dy, dx) offset, with its coordinates shifted accordingly."""
    structs = (
        f"struct({x_col} + {dx} AS {x_col}, {y_col} + {dy} AS {y_col})"
        for dy, dx in offsets
    )
    return expr(f"inline(array({', '.join(structs)}))")
