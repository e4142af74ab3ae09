"""Multi-band photometry on coadds, with one aperture per source so that colours are consistent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from lumatile.model import SkyMap
from lumatile.operators.groups import SaltedGroups
from lumatile.operators.sky.detection import (
    SKY_PIXEL_COLUMNS,
    DetectionConfig,
    detect_footprints,
    compute_patch_snr,
)
from lumatile.operators.staging import checkpoint, lookup, stage

GRID_KEYS = ["grid_x", "grid_y"]


def measure_bands(
    coadds: DataFrame, sky: SkyMap, detector: DetectionConfig = DetectionConfig()
) -> DataFrame:
    """Measure sources in patch tiles with a `band`, returning one row per source and covering band.

    A pixel belongs to a source if it is significant in any band. `area`, `cx` and `cy` are computed
    across all bands. `n_pixels`, `flux` and `flux_err` are per band, however faint the source, and
    `detected` indicates whether the source would have been detected in that band alone.
    """
    snr_tiles = checkpoint(compute_patch_snr(coadds, sky, detector, ["band"]))
    cells = snr_tiles.selectExpr(
        "band", f"inline(arrays_zip({', '.join(SKY_PIXEL_COLUMNS)}, snr))"
    )
    cells = cells.withColumn("detected", col("snr") > detector.threshold)

    # The maximum SNR across bands is a unit-variance image that needs no further filtering.
    max_snr = cells.where("detected").groupBy(*GRID_KEYS).agg(F.max("snr").alias("v"))
    unfiltered_config = DetectionConfig(detector.threshold, radius=0)
    footprints = detect_footprints(
        max_snr.withColumn("variance", lit(1.0)), sky, unfiltered_config
    )
    apertures = stage(footprints.select(*GRID_KEYS, "source_id"))

    # Take moments about the source's first pixel (encoded in its id) to keep precision at large coordinates.
    first_pixel = {"x": f"source_id % {sky.size}", "y": f"source_id div {sky.size}"}
    aggregates = [
        "int(count(*)) AS n_pixels",
        "sum(v) AS flux",
        "sqrt(sum(variance)) AS flux_err",
        "any(detected) AS detected",
        "sum(greatest(v, 0D)) AS light",
        *(
            f"sum(greatest(v, 0D) * (grid_{axis} - {first_pixel[axis]})) AS moment_{axis}"
            for axis in "xy"
        ),
    ]
    source_cells = lookup(cells, apertures.side(), GRID_KEYS)
    by_band = checkpoint(
        source_cells.groupBy("source_id", "band").agg(*map(expr, aggregates))
    )

    source_groups = SaltedGroups(by_band, ["source_id"], ["band"])
    centroid_exprs = {
        f"c{axis}": f"{first_pixel[axis]} + try_divide(sum(moment_{axis}), sum(light))"
        for axis in "xy"
    }
    areas = apertures.table.groupBy("source_id").agg(expr("int(count(*)) AS area"))
    centroids = source_groups.summary(
        **{name: expr(expression) for name, expression in centroid_exprs.items()}
    )
    return source_groups.join(centroids.join(areas, "source_id")).select(
        "source_id",
        "band",
        "area",
        "n_pixels",
        "flux",
        "flux_err",
        "detected",
        "cx",
        "cy",
    )
