"""Tissue classification from tensor metrics, by supervised learning or k-means clustering."""

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    lower,
    struct,
    trim,
    when,
)

from lumatile.model import SUBJECT_KEYS, XYZ
from lumatile.operators.mri import tensors
from lumatile.operators.staging import broadcast_if_small, scratch_table, stage

TISSUE_CLASSES = ["gray", "white", "csf"]
VOXEL_KEYS = [*SUBJECT_KEYS, *XYZ]
# Diffusivities are near 1e-3 mm^2/s; this puts them on the same scale as the anisotropy.
MD_SCALE = 1000.0
# Classifier features, each discretized into a small number of integer bins.
FEATURE_EXPRESSIONS = {
    "fa_level": "floor(fa * 25)",
    "md_level": f"least(floor(md * {MD_SCALE} * 8), 30)",
    "radius_level": "floor(radius * 16)",
    "scan_fa_level": "floor(scan_fa * 10)",
}

SEED_BINS = 64
CENTROID_TOLERANCE = 1e-3


def get_consensus_labels(labels: DataFrame) -> DataFrame:
    """Return the ground-truth tissue (`truth`) of each voxel whose valid manual labels all agree."""
    normalized = labels.withColumn("truth", lower(trim("tissue")))
    valid_labels = normalized.where(col("truth").isin(TISSUE_CLASSES))
    label_bounds = valid_labels.groupBy(*VOXEL_KEYS).agg(
        F.min("truth").alias("truth"), F.max("truth").alias("other")
    )
    return label_bounds.where("truth = other").drop("other")


def extract_voxel_features(eigen_tiles: DataFrame) -> DataFrame:
    """Compute `fa`, `md`, `radius` and `scan_fa` for each voxel of the decomposed fits.

    `radius` is 0 at the image's centre and 1 at its faces, and `scan_fa` is the mean fa in the
    subject's brain. A volume with no signal corrupts every tensor in its scan. `scan_fa` lets the
    classifier detect this, and `radius` gives it a feature to fall back on.
    """
    tiles = stage(eigen_tiles)
    cells = tensors.voxels(
        tiles.table, tensors.EIGENVALUE_COLUMNS, [*SUBJECT_KEYS, "extent"]
    )
    cells = tensors.with_diffusion_metrics(cells)
    scan_stats = cells.groupBy(*SUBJECT_KEYS).agg(
        expr("nvl(avg(if(inside, fa, NULL)), 0D) AS scan_fa")
    )
    squared_radius = " + ".join(
        f"pow((2 * {axis} + 1) / extent[{i}] - 1, 2)" for i, axis in enumerate(XYZ)
    )
    features = cells.selectExpr(
        *VOXEL_KEYS, "inside", "fa", "md", f"sqrt({squared_radius}) AS radius"
    )
    return features.join(broadcast_if_small(scan_stats, tiles.rows), SUBJECT_KEYS)


def train_classifier(examples: DataFrame) -> PipelineModel | None:
    """Train a decision tree on `extract_voxel_features` rows labelled with `truth`.

    Returns None if there are no examples. Duplicates are aggregated into weighted examples, which
    bounds the training set size regardless of the number of labels. Partitioning and sort order
    are fixed so that training is deterministic.
    """
    label = array_position(lit(TISSUE_CLASSES), col("truth")) - 1
    counts = (
        _with_features(examples)
        .groupBy(*FEATURE_EXPRESSIONS, label.alias("label"))
        .count()
    )
    training = stage(
        counts.repartition(4, *FEATURE_EXPRESSIONS).sortWithinPartitions(
            *FEATURE_EXPRESSIONS, "label"
        )
    )
    if not training.rows:
        return None
    stages = [
        VectorAssembler(inputCols=list(FEATURE_EXPRESSIONS), outputCol="features"),
        DecisionTreeClassifier(
            weightCol="count", maxDepth=5, minInstancesPerNode=2, seed=0
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=TISSUE_CLASSES
        ),
    ]
    # Declare the classes in the metadata so that training works even if only one class is present.
    label_metadata = {"ml_attr": {"type": "nominal", "vals": TISSUE_CLASSES}}
    return Pipeline(stages=stages).fit(
        training.table.withMetadata("label", label_metadata)
    )


def classify_tissues(voxels: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the `predicted` tissue class. Without a model, use fixed thresholds on md and fa."""
    if model is None:
        fallback_expr = (
            "CASE WHEN md > 2e-3 THEN 'csf' WHEN fa > 0.2 THEN 'white' ELSE 'gray' END"
        )
        return voxels.withColumn("predicted", expr(fallback_expr))
    return model.transform(_with_features(voxels)).select(*voxels.columns, "predicted")


def _with_features(voxels: DataFrame) -> DataFrame:
    return voxels.withColumns(
        {name: expr(expression) for name, expression in FEATURE_EXPRESSIONS.items()}
    )


def cluster_tissues(voxels: DataFrame, k: int = 3) -> DataFrame:
    """Run k-means on (fa, scaled md), adding `cluster_no` (by ascending md) and the centroid.

    Random initialization would make the result depend on row order. Centroids are initialized from
    a fixed-size histogram instead, which usually leaves only one or two passes over the voxels. A
    single outlier can coarsen the histogram and force many passes, so each pass is kept cheap by
    aggregating only two materialized columns.
    """
    points = scratch_table(
        voxels.withColumn("scaled_md", col("md") * MD_SCALE), "tissue-points"
    )
    (max_scaled_md,) = points.agg(F.max("scaled_md")).first()
    centroids = _refine_centroids(points, _init_centroids(points, max_scaled_md, k), k)
    cluster_index, _ = _nearest_centroid(centroids)
    clustered = points.withColumn("cluster_no", cluster_index).drop("scaled_md")
    return clustered.withColumns(
        {
            "centre_fa": lit([fa for _, fa in centroids])[col("cluster_no")],
            "centre_md": lit([md / MD_SCALE for md, _ in centroids])[col("cluster_no")],
        }
    )


def _init_centroids(
    points: DataFrame, max_scaled_md: float | None, k: int
) -> list[tuple[float, float]]:
    """Cluster the histogram bins, greedily adding the centroid that reduces the cost the most."""
    if max_scaled_md is None:
        return [(0.0, 0.0)]
    bin_keys = [
        floor(col("scaled_md") / (max_scaled_md or 1) * SEED_BINS),
        floor(col("fa") * SEED_BINS),
    ]
    histogram = sorted(points.groupBy(*bin_keys).agg(*_centroid_aggregates()).collect())
    counts, means = np.hsplit(np.array([row[2:] for row in histogram], float), [1])

    def squared_distances(centroids):
        return ((means[:, None] - centroids) ** 2).sum(axis=2)

    centroids = np.average(means, axis=0, weights=counts[:, 0])[None]
    for _ in range(min(k, len(means)) - 1):
        min_distances = squared_distances(centroids).min(axis=1, keepdims=True)
        costs = [
            (counts * np.minimum(min_distances, squared_distances(mean[None]))).sum()
            for mean in means
        ]
        centroids, previous = np.vstack([centroids, means[np.argmin(costs)]]), np.inf
        while np.abs(centroids - previous).max() > 1e-9:
            weights = counts * (
                squared_distances(centroids).argmin(axis=1)[:, None]
                == range(len(centroids))
            )
            sizes = weights.sum(axis=0)[:, None]
            previous = centroids
            centroids = np.where(
                sizes > 0, weights.T @ means / np.maximum(sizes, 1), centroids
            )
    return [tuple(centroid) for centroid in centroids.tolist()]


def _refine_centroids(points: DataFrame, centroids: list[tuple], k: int) -> list[tuple]:
    """Run Lloyd's algorithm, reseeding missing clusters at the point farthest from its centroid."""
    while True:
        centroids = sorted(centroids)
        cluster_index, squared_distance = _nearest_centroid(centroids)
        clusters = (
            points.groupBy(cluster_index.alias("number"))
            .agg(*_centroid_aggregates())
            .collect()
        )
        if not clusters:
            return centroids
        active_centroids = [centroids[row[0]] for row in clusters]
        means = [tuple(row[2:4]) for row in clusters]
        farthest_point = F.max(struct(squared_distance, "scaled_md", "fa"))
        if (
            len(active_centroids) < k
            and (outlier := points.agg(farthest_point).first()[0])[0] > 0
        ):
            centroids = [*active_centroids, tuple(outlier[1:])]
        elif np.abs(np.subtract(active_centroids, means)).max() > CENTROID_TOLERANCE:
            centroids = means
        else:
            return sorted(active_centroids)


def _centroid_aggregates() -> list[Column]:
    """Return count and mean aggregates, rounded so that summation order does not affect them."""
    return [count("*"), F.round(avg("scaled_md"), 7), F.round(avg("fa"), 7)]


def _nearest_centroid(centroids: list[tuple]) -> tuple[Column, Column]:
    """Return the nearest centroid's index (the lowest on ties) and the squared distance to it."""
    deltas = [(col("scaled_md") - md, col("fa") - fa) for md, fa in centroids]
    distances = [d_md * d_md + d_fa * d_fa for d_md, d_fa in deltas]
    min_distance = least(*distances) if len(distances) > 1 else distances[0]
    return (
        coalesce(
            *(when(d.eqNullSafe(min_distance), i) for i, d in enumerate(distances))
        ),
        min_distance,
    )
