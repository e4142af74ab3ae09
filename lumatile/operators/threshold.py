"""Otsu thresholding: the histogram split that maximizes between-class variance (Otsu 1979)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def with_value_range(tiles: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Add each image's minimum `lo` and maximum `hi`. Whole images need no keys and no shuffle."""
    range_exprs = {"lo": "double(array_min(data))", "hi": "double(array_max(data))"}
    if keys:
        over_clause = f"OVER (PARTITION BY {', '.join(keys)})"
        range_exprs = {
            "lo": f"min({range_exprs['lo']}) {over_clause}",
            "hi": f"max({range_exprs['hi']}) {over_clause}",
        }
    return tiles.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in range_exprs.items())
    )


def otsu_threshold(tiles: DataFrame, keys: Sequence[str], bins: int = 256) -> DataFrame:
    """Compute each image's `threshold` and `n_above`, the number of values strictly above it.

    Every tile must have the value range of its whole image in `lo` and `hi`. The threshold is the
    centre of the last background bin, the lowest on ties; for a constant image it is that constant.
    Only histograms are shuffled, and each window partition has at most `bins` rows.
    """
    bin_centre = f"lo + (bin + 0.5D) * (hi - lo) / {bins}"
    binned = tiles.selectExpr(*keys, "lo", "hi", "explode(data) AS v").selectExpr(
        "*",
        f"if(hi > lo, least(floor({bins} * (v - lo) / (hi - lo)), {bins - 1}), 0) AS bin",
    )
    histogram = binned.groupBy(*keys, "bin").agg(
        F.count("*").alias("n"),
        F.expr(f"max({bin_centre})").alias("threshold"),
        F.expr(f"count_if(v > {bin_centre})").alias("n_upper_half"),
    )

    image_window = Window.partitionBy(*keys).orderBy("bin")
    cumulative_window = image_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = image_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count = F.sum("n")
    moment = F.sum(col("n") * col("bin"))
    candidates = histogram.withColumns(
        {
            "n0": count.over(cumulative_window),
            "n1": count.over(full_window) - count.over(cumulative_window),
            "s0": moment.over(cumulative_window),
            "s1": moment.over(full_window) - moment.over(cumulative_window),
        }
    )
    # n0 * n1 * (mean0 - mean1)^2 in units of bins, computed from integers so that ties are exact.
    score = "coalesce(try_divide(pow(double(s0) * n1 - double(s1) * n0, 2), double(n0) * n1), -1D)"
    best_expr = (
        f"max(struct({score}, -bin, threshold, n1 + n_upper_half AS n_above)) AS best"
    )
    return (
        candidates.groupBy(*keys)
        .agg(F.expr(best_expr))
        .select(*keys, "best.threshold", "best.n_above")
    )
