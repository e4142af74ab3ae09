"""Connected components of an edge table (Kiveris et al. 2014, large-star and small-star)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from lumatile.operators.groups import SaltedGroups
from lumatile.operators.staging import StagedTable, stage, stage_with_fresh_stats


def connected_components(edges: DataFrame) -> StagedTable:
    """Map each `node` of a two-column edge table to `root`, the smallest id in its component.

    Roots themselves have no row. The number of iterations is logarithmic in the component size.
    Only aggregations and salted joins are used, so no task has to process a whole component.
    """
    src, dst = edges.columns
    oriented_edges = stage(
        _orient_edges(edges.select(greatest(src, dst), least(src, dst)))
    )
    while oriented_edges.rows and not _is_star_forest(oriented_edges.table):
        oriented_edges = stage_with_fresh_stats(
            _small_star(_large_star(oriented_edges.table)), "links"
        )
    return oriented_edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "root").where("node > root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, is_node)")
    degrees = endpoints.groupBy("id").agg(
        F.sum("is_node").alias("as_node"), count("*").alias("uses")
    )
    return degrees.where("as_node > 0 AND uses > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    stars = SaltedGroups(edges, ["root"], ["node"])
    joined = stars.join(stars.summary().join(min_neighbours, "root"), "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_root = SaltedGroups(edges, ["node"], ["root"]).with_totals(
        lowest=F.min("root")
    )
    return _orient_edges(
        with_min_root.selectExpr("explode(array(node, root))", "lowest")
    )
