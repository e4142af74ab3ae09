"""Test event and variable object detection against a flood-fill reference and injected sources."""

from itertools import product

import numpy as np
import pytest

from lumatile.operators.sky.transients import (
    VettingConfig,
    find_events,
    variable_objects,
    vet_events,
)
from lumatile.plans.coadds import find_transients
from lumatile.queries import stacking
from lumatile.queries.inputs import SKY_MAP
from tests.support.compare import assert_same_rows, rows_of
from tests.support.phantoms import make_star_field
from tests.test_differencing import STARS, tables

TILES_SCHEMA = """visit long, px int, py int, origin array<int>, shape array<int>, n_changed long,
           diff array<double>, snr array<double>"""


def flood_fill(pixels) -> list[list[tuple]]:
    """Return the connected components of (visit, y, x) pixels, each in row-major order."""
    unvisited, components = set(pixels), []
    while unvisited:
        component = [unvisited.pop()]
        for visit, y, x in component:
            neighbours = unvisited & {
                (visit, y + dy, x + dx) for dy, dx in product((-1, 0, 1), repeat=2)
            }
            unvisited -= neighbours
            component += neighbours
        components.append(sorted(component))
    return components


def reference_events(changed_pixels: dict[tuple, tuple]) -> list[dict]:
    """Build events from the (diff, snr) of changed pixels and vet them by all-pairs comparison."""
    events = []
    for component in flood_fill(changed_pixels):
        (visit, *_), y, x = np.transpose(component).tolist()
        diff, snr = np.transpose([changed_pixels[pixel] for pixel in component])
        peak_idx = np.argmax(np.abs(snr))
        weights = np.abs(diff)
        events.append(
            dict(
                visit=visit,
                event_id=y[0] * SKY_MAP.size + x[0],
                px=x[peak_idx] // 20,
                py=y[peak_idx] // 20,
            )
            | dict(
                area=len(component),
                flux=diff.sum(),
                flux_err=np.linalg.norm(diff / snr),
            )
            | dict(gained=weights[diff > 0].sum(), lost=weights[diff < 0].sum())
            | dict(cx=np.average(x, weights=weights), cy=np.average(y, weights=weights))
            | dict(
                peak_x=x[peak_idx],
                peak_y=y[peak_idx],
                peak=diff[peak_idx],
                peak_snr=snr[peak_idx],
            )
        )
    for e in events:
        neighbours = [
            o
            for o in events
            if max(abs(o[n] - e[n]) for n in ("peak_x", "peak_y")) <= 1
        ]
        abs_flux = e["gained"] + e["lost"]
        subthreshold_margin = max(5 - e["area"], 0) * 5 / abs(e["peak_snr"])
        rules = {
            "echo": any(other["peak"] / e["peak"] < -1.5 for other in neighbours),
            "dipole": min(e["gained"], e["lost"]) >= 0.3 * abs_flux,
            "spike": abs_flux / abs(e["peak"]) - 1 + subthreshold_margin < 1,
            "brightened": e["flux"] > 0,
        }
        e["kind"] = next((kind for kind, matches in rules.items() if matches), "faded")
    return events


def reference_objects(events: list[dict]) -> list[tuple]:
    real_events = [e for e in events if e["kind"] in ("brightened", "faded")]
    objects = []
    for peaks in flood_fill((0, e["peak_y"], e["peak_x"]) for e in real_events):
        object_events = [
            e for e in real_events if (0, e["peak_y"], e["peak_x"]) in peaks
        ]
        visits, flux, snr, *centroids = (
            [e[name] for e in object_events]
            for name in ("visit", "flux", "peak_snr", "cx", "cy")
        )
        id_and_centroid = peaks[0][1] * SKY_MAP.size + peaks[0][2], *np.average(
            centroids, 1, np.abs(flux)
        )
        visit_stats = len(object_events), len(set(visits)), min(visits), max(visits)
        objects.append(
            (*id_and_centroid, *visit_stats, min(flux), max(flux), max(map(abs, snr)))
        )
    return objects


def test_queries_match_flood_fill_of_difference_images(spark, data_dir):
    pixels = stacking.difference_images(spark, data_dir).where("changed").collect()
    events = reference_events(
        {(p.visit, p.grid_y, p.grid_x): (p.diff, p.snr) for p in pixels}
    )
    expected = [tuple(event.values()) for event in events]
    assert_same_rows(stacking.transient_candidates(spark, data_dir), expected, 1e-6)
    assert_same_rows(
        stacking.variable_objects(spark, data_dir), reference_objects(events), 1e-6
    )


def test_events_merge_across_tile_and_patch_boundaries(spark):
    # Synthetic difference images: increasingly dense noise, up to an event spanning four patches.
    rng = np.random.default_rng(3)
    tiles = []
    changed_pixels = {}
    for visit, density in enumerate((0, 0.02, 0.1, 0.65)):
        snr = rng.normal(6, 12, (40, 40)) * (rng.random((40, 40)) < density)
        snr[rng.random(snr.shape) < 0.03] = np.nan
        diff = snr * rng.uniform(1, 2, snr.shape)
        changed_pixels |= {
            (visit, y, x): (diff[y, x], snr[y, x])
            for y, x in np.argwhere(np.abs(snr) > 5)
        }
        for y, x in product(range(0, 40, 5), range(0, 40, 10)):
            planes = [
                plane[y : y + 5, x : x + 10].ravel().tolist() for plane in (diff, snr)
            ]
            bbox = ([y % 20 + 1, x % 20 + 1], [5, 10])
            n_changed = sum(abs(s) > 5 for s in planes[1])
            tiles.append((visit, x // 20, y // 20, *bbox, n_changed, *planes))
    tiles = spark.createDataFrame(tiles, TILES_SCHEMA)
    events = reference_events(changed_pixels)
    assert (
        max(e["area"] for e in events) > 100 and len({e["kind"] for e in events}) == 5
    )

    vetted = vet_events(find_events(tiles, SKY_MAP))

    assert_same_rows(vetted, [tuple(event.values()) for event in events])
    assert_same_rows(variable_objects(vetted, SKY_MAP), reference_objects(events))
    assert variable_objects(
        vet_events(find_events(tiles.where("visit = 0"), SKY_MAP)), SKY_MAP
    ).isEmpty()


def test_distinguishes_flaring_star_from_cosmic_ray_and_its_echoes(spark, output):
    noise = np.random.default_rng(4).normal(size=(12, 22, 42))
    images = dict(enumerate(make_star_field((22, 42), STARS) + noise))
    # Inject a star on the patch boundary that flares twice, and a cosmic ray hit.
    for visit in (2, 7):
        images[visit] += make_star_field((22, 42), [(20.5, 16, 30)])
    images[5][5, 29] += 150

    events = find_transients(*tables(spark, images), SKY_MAP, output)

    expected_kinds = [(2, "brightened"), (5, "spike"), (7, "brightened")]
    assert rows_of(events.where("kind != 'echo'"), "visit", "kind") == expected_kinds
    assert events.where("kind = 'echo' AND peak_x = 28 AND peak_y = 4").count() == 11
    (star,) = variable_objects(events, SKY_MAP).collect()
    assert (star.n_visits, star.first_visit, star.last_visit) == (2, 2, 7)
    assert (star.cx, star.cy) == pytest.approx((19.5, 15), abs=0.2)


def test_vetting_config_rejects_invalid_thresholds():
    with pytest.raises(ValueError):
        VettingConfig(lobe_share=0)
