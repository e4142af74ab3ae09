"""Cluster similar items from their hash buckets without materializing a row per pair.

* Exact duplicates are collapsed into one *node*, identified by their smallest id.
* Buckets with the same smallest node (`leader`) form a *bucket group*. Near duplicates share most
  of their buckets, so their contents are shuffled once or twice rather than once per bucket.
* A bucket group is split into blocks of bounded size, and each pair of blocks is a *tile*. For each
  node, a tile emits only a link count and one connected node.
* In a hot (`crowded`) bucket of near duplicates, those closest to the most central member form a
  *core*. The triangle inequality guarantees they are linked, so tiles do not compare them.
* A hot bucket can also hold items that overlap heavily but are not similar. If the measure has an
  exact filter, it re-buckets the members of all hot buckets, leaving most with no candidates.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from lumatile.llm.arrays import parent_indices, run_offsets
from lumatile.llm.batches import SLICE_BYTES, rebatch_by_group
from lumatile.operators.components import connected_components
from lumatile.operators.groups import SaltedGroups
from lumatile.operators.staging import checkpoint, broadcast_if_small, stage

# Each of an item's buckets has a numbered slot, and a set of slots is a 64-bit mask.
MAX_SLOTS = 64
BLOCK_BYTES = 4 << 20
TILE_KEYS = ("leader", "low", "high")


def in_slot(nodes: pa.RecordBatch, slot: int) -> np.ndarray:
    """Return a mask of the nodes whose bucket in `slot` belongs to the current bucket group."""
    return (nodes["slots"].to_numpy() >> slot & 1).astype(bool)


class HotBucketFilter(NamedTuple):
    """An exact filter that finds all links among the members of hot buckets.

    `post` maps their contents to postings of `id`, `bucket` and `host`, such that every linked pair
    shares a bucket in which at least one is a `host` (indexed rather than probe-only). `verify` is
    as in `SimilarityLinker`. It also receives `leaders` (all of a node's bucket groups) and `hosts`
    (those where it is indexed), and must use them to report each pair in only one group.
    """

    post: Callable[[DataFrame], DataFrame]
    verify: Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]


@dataclass(frozen=True)
class SimilarityLinker:
    """Cluster items using the callbacks supplied by a similarity measure.

    `post` emits one row per node and bucket, adding `slot`, `bucket` and `resident`. A bucket's
    `resident` nodes are compared with all of its nodes that have a greater id. `content` maps
    input rows to `id`, `digest` and `content`, and only receives rows that have candidates.
    `verify` takes two blocks of nodes with their contents and returns their adjacency matrix; it
    must report a pair in only one of the buckets they share. `in_core` checks whether a node's
    content is close enough to that of a hot bucket's centre to belong to its core.

    If `max_flips` is set, items have a `sketch` of longs, and a node stays in a bucket only if a
    candidate there is within that Hamming distance. This avoids shuffling content for random
    collisions.
    """

    post: Callable[[DataFrame], DataFrame]
    content: Callable[[DataFrame], DataFrame]
    verify: Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]
    in_core: Callable[[Column, Column], Column]
    block_size: int
    max_flips: int | None = None
    crowd_filter: HotBucketFilter | None = None

    def classes(self, rows: DataFrame, items: DataFrame) -> DataFrame:
        """Return each distinct `id` with `n_links` and `class_id`, the smallest id in its cluster.

        `items` holds the hashes of the input `rows`, with `id`, `bytes` (content size) and
        `digest`, which is equal for exact duplicates and null for items that cannot be linked. If
        items share an id, the one with the smallest digest is used. A null id is never linked and
        gets a null `class_id`.
        """
        items = checkpoint(
            items.withColumn("digest", expr("IF(id IS NULL, NULL, digest)"))
        )
        id_digests = checkpoint(
            items.groupBy("id").agg(F.min("digest").alias("digest"))
        )
        by_digest = SaltedGroups(
            id_digests.where("digest IS NOT NULL"), ["digest"], ["id"]
        )
        canonical = by_digest.summary(id=F.min("id"), copies=count("*"))
        nodes = checkpoint(
            items.join(canonical, ["id", "digest"]).dropDuplicates(["id", "digest"])
        )

        links = checkpoint(self._links(rows, nodes.drop("salts")))
        link_counts = links.groupBy("id").agg(F.sum("links").alias("links"))
        roots = connected_components(links.select("id", "root")).table.toDF(
            "id", "root"
        )
        clusters = (
            nodes.join(link_counts, "id", "left")
            .join(roots, "id", "left")
            .selectExpr(
                "digest",
                "salts",
                "copies - 1 + coalesce(links, 0) AS n_links",
                "coalesce(root, id) AS class_id",
            )
        )
        singletons = id_digests.where("digest IS NULL").selectExpr(
            "id", "0L AS n_links", "id AS class_id"
        )
        return by_digest.join(clusters).drop("digest").unionByName(singletons)

    def _links(self, rows: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return (id, links, root) rows: partial link counts and edges that span each cluster."""
        members = stage(
            self._neighbourhoods(nodes), a_member=expr("min(IF(crowded, id, NULL))")
        )
        contents = self._contents(rows, nodes.join(members.table, "id", "left_semi"))
        indexed = members.table.withColumn("host", lit(True))
        if members.metrics["a_member"] is None:
            return self._compare(
                indexed.withColumn("core", lit(None)), contents, self.verify
            )

        contents = checkpoint(contents)
        cores = checkpoint(self._cores(members.table, contents))
        core_totals = SaltedGroups(cores, ["core"], ["id"]).with_totals(
            total=F.sum("copies")
        )
        links = core_totals.selectExpr("id", "total - copies AS links", "core AS root")
        if self.crowd_filter is None:
            with_cores = indexed.join(cores.drop("copies"), "id", "left")
            return links.union(self._compare(with_cores, contents, self.verify))

        # Treat all hot bucket members as one core, so this pass only compares them with other nodes.
        hot_nodes = members.table.where("crowded").select("id", "bytes").distinct()
        hot_core = hot_nodes.select(
            "id", lit(members.metrics["a_member"]).alias("core")
        )
        cold_members = indexed.where("quiet_slots != 0").withColumn(
            "slots", col("quiet_slots")
        )
        links = links.union(
            self._compare(
                cold_members.join(hot_core, "id", "left"), contents, self.verify
            )
        )
        return links.union(self._links_in_crowds(hot_nodes, contents, cores))

    def _links_in_crowds(
        self, hot_nodes: DataFrame, contents: DataFrame, cores: DataFrame
    ) -> DataFrame:
        postings = checkpoint(
            self.crowd_filter.post(contents.join(hot_nodes, "id", "left_semi"))
        )
        buckets = SaltedGroups(postings, ["bucket"], ["id"])
        bucket_stats = buckets.summary(
            leader=expr("min(IF(host, id, NULL))"), size=count("*")
        )
        entries = buckets.join(bucket_stats.where("leader IS NOT NULL AND size > 1"))
        members = checkpoint(
            entries.groupBy("leader", "id").agg(expr("any(host) AS host"))
        )
        node_groups = members.groupBy("id").agg(
            collect_list("leader").alias("leaders"),
            expr("collect_list(IF(host, leader, NULL)) AS hosts"),
        )
        with_cores = members.join(hot_nodes, "id").join(
            cores.drop("copies"), "id", "left"
        )
        payloads = contents.select("id", "copies", "content").join(node_groups, "id")
        return self._compare(
            with_cores.withColumn("slots", lit(0)), payloads, self.crowd_filter.verify
        )

    def _contents(self, rows: DataFrame, nodes: DataFrame) -> DataFrame:
        """Add `content` to the nodes by re-reading their input rows."""
        staged = stage(nodes.drop("bytes", "sketch"))
        node_rows = rows.join(
            broadcast_if_small(staged.table.select("id"), staged.rows),
            "id",
            "left_semi",
        )
        with_content = staged.table.join(self.content(node_rows), ["id", "digest"])
        return with_content.dropDuplicates(["id", "digest"]).drop("digest")

    def _neighbourhoods(self, nodes: DataFrame) -> DataFrame:
        sketch_cols = [] if self.max_flips is None else ["sketch"]
        postings = self.post(nodes).select(
            "id", "bytes", "slot", "bucket", "resident", *sketch_cols
        )
        buckets = SaltedGroups(postings, ["bucket"], ["id"])
        shared_buckets = buckets.summary(
            leader=F.min(when(col("resident"), col("id"))),
            last=F.max("id"),
            size=count("*"),
        ).where("last > leader")
        entries = buckets.join(shared_buckets.drop("last")).where("id >= leader")
        entries = entries.withColumn("crowded", col("size") > self.block_size)
        if self.max_flips is not None:
            # Hot buckets skip the prefilter, so their entries can be salted across partitions.
            salted_bucket = expr("IF(crowded, xxhash64(bucket, id), bucket)")
            partitioned = entries.withColumn("bucket", salted_bucket).repartition(
                "bucket"
            )
            entries = partitioned.sortWithinPartitions("bucket", "id").mapInArrow(
                partial(_prefilter_candidates, max_flips=self.max_flips),
                entries.drop("sketch").schema,
            )
        return entries.groupBy("leader", "id", "bytes").agg(
            expr("bit_or(shiftleft(1L, slot)) AS slots"),
            expr("bit_or(IF(crowded, 0L, shiftleft(1L, slot))) AS quiet_slots"),
            expr("sum(IF(resident, size, 0)) AS company"),
            expr("any(crowded) AS crowded"),
        )

    def _cores(self, members: DataFrame, contents: DataFrame) -> DataFrame:
        """Return the nodes in each core, keyed by its centre: the node with the most collisions."""
        node_stats = members.groupBy("id").agg(
            expr("min(IF(crowded, leader, NULL)) AS crowd"),
            F.sum("company").alias("company"),
        )
        hot_groups = SaltedGroups(
            node_stats.where("crowd IS NOT NULL").join(contents, "id"),
            ["crowd"],
            ["id"],
        )
        centres = hot_groups.summary(core=F.max(struct("company", "id"))["id"]).join(
            contents.selectExpr("id AS core", "content AS centre"), "core"
        )
        core_members = hot_groups.join(centres).where(
            self.in_core(col("content"), col("centre"))
        )
        return core_members.select("id", "copies", "core")

    def _compare(
        self, members: DataFrame, contents: DataFrame, verify: Callable
    ) -> DataFrame:
        """Partition the bucket groups into tiles and find the links within each tile.

        A block holds one kind of member: the largest core that has a `host` (`n_settled` blocks),
        hosts outside that core (`n_loose`), or the remaining probe-only nodes (`n_visiting`). Only
        the `n_loose` blocks are compared with blocks of the same kind.
        """
        members = members.withColumn("core", col("core").cast("long"))
        block_fraction = greatest(col("bytes") / BLOCK_BYTES, lit(1 / self.block_size))
        members = members.withColumn(
            "share", ceil(least(block_fraction, lit(1)) * BLOCK_BYTES)
        )
        core_loads = SaltedGroups(members, ["leader", "core"], ["id"]).summary(
            load=F.sum("share"), hosting=expr("sum(IF(host, share, 0))")
        )
        group_loads = core_loads.groupBy("leader").agg(
            bit_or("salts").alias("salts"),
            F.sum("hosting").alias("hosting"),
            expr("sum(load - hosting) AS visiting"),
            expr(
                "max(IF(core IS NULL OR hosting = 0, NULL, struct(load, core, hosting))) main"
            ),
        )
        layouts = group_loads.selectExpr(
            "leader",
            "salts",
            "main.core AS main_core",
            f"ceil((hosting - nvl(main.hosting, 0)) / {BLOCK_BYTES}) AS n_loose",
            f"ceil(nvl(main.load, 0) / {BLOCK_BYTES}) AS n_settled",
            f"ceil((visiting - nvl(main.load - main.hosting, 0)) / {BLOCK_BYTES}) AS n_visiting",
        )
        # For each kind of member: [first block index, block count, blocks to skip when pairing].
        kind_sql = """CASE WHEN core = main_core THEN array(n_loose, n_settled, n_settled)
                       WHEN host THEN array(0, n_loose, 0)
                       ELSE array(n_loose + n_settled, n_visiting, n_visiting) END AS kind"""
        assigned = SaltedGroups(members, ["leader"], ["id"]).join(
            layouts.where("n_loose + n_visiting > 0")
        )
        assigned = assigned.selectExpr("*", kind_sql).selectExpr(
            *("id", "leader", "slots", "host", "kind"),
            "coalesce(core, id) AS core",
            "kind[0] + pmod(hash(id), kind[1]) AS block",
            "n_loose + n_settled + n_visiting - kind[2] AS n_partners",
        )
        tiles = (
            assigned.join(contents, "id")
            .withColumn("partner", expr("explode(sequence(0, n_partners - 1))"))
            .withColumn("partner", expr("partner + IF(partner < kind[0], 0, kind[2])"))
            .selectExpr(
                "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
            )
            .drop("partner", "n_partners", "kind")
        )
        return (
            tiles.repartition(*TILE_KEYS)
            .sortWithinPartitions(*TILE_KEYS, "block")
            .mapInArrow(
                lambda batches: _link_tiles(batches, verify),
                "id long, links long, root long",
            )
        )


def _prefilter_candidates(
    batches: Iterable[pa.RecordBatch], max_flips: int
) -> Iterator[pa.RecordBatch]:
    """Keep entries with a candidate within `max_flips` bits and recompute each bucket's leader."""
    for batch in rebatch_by_group(batches, ["bucket"], SLICE_BYTES):
        sketches = (
            batch["sketch"]
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(batch.num_rows, -1)
        )
        bucket_idx = np.append(
            parent_indices(run_offsets(batch["bucket"].to_numpy())), -1
        )
        is_hot = batch["crowded"].to_numpy(zero_copy_only=False)
        keep, offset = is_hot.copy(), 1
        active = np.flatnonzero(batch["resident"].to_numpy(zero_copy_only=False))
        while len(active := active[bucket_idx[active + offset] == bucket_idx[active]]):
            distances = np.bitwise_count(
                sketches[active] ^ sketches[active + offset]
            ).sum(axis=1)
            keep[active[distances <= max_flips]] = keep[
                active[distances <= max_flips] + offset
            ] = True
            offset += 1

        entries = batch.drop_columns("sketch").filter(keep)
        runs = run_offsets(bucket_idx[:-1][keep])
        min_ids = np.repeat(entries["id"].to_numpy()[runs[:-1]], np.diff(runs))
        leaders = pa.array(
            np.where(is_hot[keep], entries["leader"].to_numpy(), min_ids)
        )
        yield entries.set_column(
            entries.schema.get_field_index("leader"), "leader", leaders
        )


def _link_tiles(
    batches: Iterable[pa.RecordBatch], verify: Callable
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, TILE_KEYS, SLICE_BYTES):
        ids, copies, cores, blocks, low, high = (
            batch[name].to_numpy()
            for name in ("id", "copies", "core", "block", "low", "high")
        )
        link_counts = np.zeros(batch.num_rows, np.int64)
        roots = ids.copy()
        for start, end in pairwise(
            run_offsets(batch["leader"].to_numpy(), low, high).tolist()
        ):
            split = start + int(np.count_nonzero(blocks[start:end] == low[start]))
            is_diagonal = low[start] == high[start]
            left = slice(start, split)
            right = slice(start if is_diagonal else split, end)
            if split == start or right.start == end:
                continue
            a, b = np.nonzero(verify(batch[left], batch[right]))
            a, b = a + left.start, b + right.start
            is_new = (a < b) & (cores[a] != cores[b])
            src = np.concatenate([a[is_new], b[is_new]])
            dst = np.concatenate([b[is_new], a[is_new]])
            np.add.at(link_counts, src, copies[dst])
            while (roots[src] != roots[dst]).any():
                np.minimum.at(roots, src, roots[dst])
        yield pa.record_batch({"id": ids, "links": link_counts, "root": roots}).filter(
            link_counts > 0
        )
