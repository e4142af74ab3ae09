"""Merkle manifest of a corpus: a single root hash, with an inclusion proof for every row.

Each group of rows has its own tree, and a top-level tree (`crown`) combines their *subroots*. Only
every `stride`-th level is stored. The nodes under a stored node form an aligned *block* of bounded
size. To generate proofs, a block's intermediate levels are recomputed from its stored nodes and
discarded once the sibling digests have been extracted.

Proofs are built top-down, and each block needs only its parent's proof. Every join is therefore
one-to-one, so neither a large group nor the top of a tree is a hot key. No Python UDFs are used.
"""

import json
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    xxhash64,
)

from lumatile.operators.cells import number_rows
from lumatile.operators.groups import SaltedGroups
from lumatile.operators.staging import checkpoint, stage

NODE_KEYS = ["tree", "position"]
BLOCK_KEYS = ["tree", "block"]
EMPTY_PROOF_SQL = "CAST(array() AS array<struct<before: string, after: string>>)"
MAX_BLOCK_SIZE = 1 << 12


@dataclass(frozen=True)
class MerkleConfig:
    """Configuration for the hashed columns, the grouping and order of leaves, and the tree shape.

    Digests are lowercase hex SHA-256. A parent hashes the digests of `arity` consecutive nodes, or
    as few as one at the end of a level. Only every `stride`-th level is stored; the stride does not
    affect the root or the proofs.
    """

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    id: str = "doc_id"
    arity: int = 2
    stride: int = 6

    def __post_init__(self):
        if self.arity < 2 or self.stride < 1 or self.span > MAX_BLOCK_SIZE:
            raise ValueError(
                f"a block of arity ** stride nodes must have from 2 to {MAX_BLOCK_SIZE}"
            )

    @property
    def span(self) -> int:
        return self.arity**self.stride

    def leaf(self) -> Column:
        """Return a row's digest, encoding each field as `<byte length>:<text>`, or `-` if null."""
        texts = (col(name).cast("string") for name in self.fields)
        encoded = (
            concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
        )
        return sha2(concat(*(coalesce(field, lit("-")) for field in encoded)), 256)

    def leaves(self, docs: DataFrame) -> DataFrame:
        """Return (tree, id, digest) rows. `tree` is non-null and sorts by group, null group first."""
        tree = coalesce(concat(lit("="), col(self.group).cast("string")), lit(""))
        return docs.select(tree, col(self.id), self.leaf()).toDF("tree", "id", "digest")


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf digest and its inclusion proof."""
    return aggregate(
        proof, leaf, lambda node, step: sha2(concat(step.before, node, step.after), 256)
    )


def build_manifest(
    docs: DataFrame, location: str, config: MerkleConfig = MerkleConfig()
) -> "Manifest":
    """Hash a table once and write its manifest to a new directory.

    Every row becomes a leaf, including duplicates. Within a group, leaves are sorted by id (nulls
    first) and then by digest; a single leaf is its own subroot. Groups are sorted bytewise, null
    group first. Null and empty fields hash differently, texts are never truncated, and columns not
    in `config` are ignored. An empty table has no root and no proofs.
    """
    return _write_manifest(config.leaves(docs), location, config)


def open_manifest(spark: SparkSession, location: str) -> "Manifest":
    """Load a stored manifest, which can generate proofs without the source documents."""
    root, header = _read_header(spark, location)
    header = json.loads(header)
    config = MerkleConfig(
        **header["scheme"] | {"fields": tuple(header["scheme"]["fields"])}
    )
    tiers = (
        [
            spark.read.parquet(_level_path(f"{location}/{tier}", n, config))
            for n in range(header[tier])
        ]
        for tier in ("groups", "crown")
    )
    return Manifest(config, root, *tiers)


@dataclass(frozen=True)
class Manifest:
    """The Merkle root and the stored levels of the group trees and the top-level tree (`crown`)."""

    scheme: MerkleConfig
    root: str | None
    groups: list[DataFrame]
    crown: list[DataFrame]

    def proofs(self, ids: DataFrame | None = None) -> DataFrame:
        """Return the id, `leaf`, `subroot`, `root` and `proof` of all leaves, or of those in `ids`.

        A proof has one step per level, holding the concatenated digests of the siblings `before`
        and `after` the node. With `ids`, only the blocks on their paths to the root are rehashed.
        """
        leaves = self.groups[0]
        if ids is not None:
            requested_ids = stage(
                ids.select(col(self.scheme.id).alias("id")).distinct()
            )
            leaves = checkpoint(leaves.join(requested_ids.side(), "id", "left_semi"))
        return self._prove(leaves, ids is not None)

    def audit(self, docs: DataFrame) -> DataFrame:
        """Return each leaf's proof, the `folded_root` computed from `docs`, and a `verified` flag.

        A leaf is matched to a row by digest, falling back to the unmatched row with the same id and
        the smallest digest. If neither exists, `folded_root` is null. See `unlisted` for added rows.
        """
        actual = checkpoint(self.scheme.leaves(docs).drop("tree").distinct())
        by_digest = SaltedGroups(self.groups[0], ["digest"], NODE_KEYS)
        expected = by_digest.summary(name=F.min(struct("id")))
        matched = expected.join(actual, "digest", "left_semi").withColumn(
            "shown", col("digest")
        )

        missing = expected.join(actual, "digest", "left_anti").withColumnRenamed(
            "salts", "own"
        )
        missing_by_id = SaltedGroups(missing, ["name"], ["digest"])
        unmatched = actual.join(expected, "digest", "left_anti").groupBy(
            struct("id").alias("name")
        )
        fallbacks = missing_by_id.summary().join(
            unmatched.agg(F.min("digest").alias("shown")), "name"
        )
        modified = missing_by_id.join(fallbacks).withColumnRenamed("own", "salts")

        leaves = checkpoint(
            by_digest.join(matched.unionByName(modified).drop("name"), "left")
        )
        computed_root = compute_root_from_proof(col("shown"), col("proof")).alias(
            "folded_root"
        )
        audited = self._prove(leaves, False, computed_root)
        return audited.withColumn(
            "verified", col("folded_root").eqNullSafe(col("root"))
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the id and `leaf` of each distinct row of `docs` that is not in the manifest."""
        actual = self.scheme.leaves(docs).select("id", "digest").distinct()
        unmatched = actual.join(
            self.groups[0].select("digest").distinct(), "digest", "left_anti"
        )
        return unmatched.select("id", "digest").toDF(self.scheme.id, "leaf")

    def revised(
        self, docs: DataFrame, location: str, removed: DataFrame | None = None
    ) -> "Manifest":
        """Apply upserts and deletes, and write the resulting manifest to a new directory.

        Rows in `docs` replace all leaves with the same id in any group, or are inserted. Other
        leaves are deleted if their id is in `removed`. Id matching is null-safe. The result equals
        a full `build_manifest`, but only the upserted texts are read and hashed.
        """
        upserts = checkpoint(self.scheme.leaves(docs))
        ids = upserts.select("id")
        ids = ids if removed is None else ids.union(removed.select(self.scheme.id))
        stale_ids = ids.distinct().select(struct("id").alias("name"))
        by_id = SaltedGroups(
            self.groups[0].withColumn("name", struct("id")), ["name"], NODE_KEYS
        )
        unchanged = by_id.join(by_id.summary().join(stale_ids, "name"), "left_anti")
        return _write_manifest(
            unchanged.select(*upserts.columns).union(upserts), location, self.scheme
        )

    def damage(self) -> DataFrame:
        """Return the stored nodes whose digests do not match their children; empty if intact.

        Use this to tell whether a failed audit is caused by the data or by a corrupt manifest. Rows
        have `tier` (groups or crown), `level`, `tree`, `position`, and the `stored` and `recomputed`
        digests, which are null if the node or all of its children, respectively, are missing.
        """
        subroots = self.groups[-1].selectExpr("'' AS tree", "tree AS id", "digest")
        spark = subroots.sparkSession
        top_level = (len(self.crown) - 1) * self.scheme.stride
        root = spark.sql(
            "SELECT '' AS tree, 0L AS position, string(?) AS digest", [self.root]
        )
        checks = [
            _find_mismatches("crown", 0, self.crown[0], subroots, ["tree", "id"]),
            _find_mismatches("crown", top_level, root, self.crown[-1], NODE_KEYS),
        ]
        for tier, levels in (("groups", self.groups), ("crown", self.crown)):
            for index, (children, stored) in enumerate(pairwise(levels), 1):
                level = index * self.scheme.stride
                parents = _build_parent_level(children, self.scheme)
                checks.append(_find_mismatches(tier, level, stored, parents, NODE_KEYS))
        return reduce(DataFrame.union, checks)

    def _prove(
        self, leaves: DataFrame, is_subset: bool, *extra_cols: Column
    ) -> DataFrame:
        root = self.crown[-1].selectExpr(*NODE_KEYS, f"{EMPTY_PROOF_SQL} AS proof")
        subroots = _propagate_proofs(
            self.crown, root, self.crown[0], False, self.scheme
        )
        subroots = subroots.selectExpr(
            "id AS tree", "0L AS position", "digest AS subroot", "proof"
        )
        return _propagate_proofs(
            self.groups, subroots, leaves, is_subset, self.scheme
        ).select(
            col("id").alias(self.scheme.id),
            col("digest").alias("leaf"),
            "subroot",
            lit(self.root).cast("string").alias("root"),
            "proof",
            *extra_cols,
        )


def audit_report(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Run `Manifest.audit`, replacing each proof with `proof_sha256`, the digest of its siblings."""
    siblings = expr(
        "array_join(transform(proof, step -> step.before || step.after), '')"
    )
    audited = manifest.audit(docs).withColumn("proof", sha2(siblings, 256))
    return audited.withColumnRenamed("proof", "proof_sha256")


def _write_manifest(leaves: DataFrame, location: str, config: MerkleConfig) -> Manifest:
    spark = leaves.sparkSession
    group_levels = _write_tree_levels(leaves, f"{location}/groups", config)
    subroots = group_levels[-1].selectExpr("'' AS tree", "tree AS id", "digest")
    top_levels = _write_tree_levels(subroots, f"{location}/crown", config)
    header = json.dumps(
        {
            "scheme": asdict(config),
            "groups": len(group_levels),
            "crown": len(top_levels),
        }
    )
    # Write the header last, as it is the manifest's commit marker.
    roots = top_levels[-1].agg(F.max("digest").alias("root"))
    roots.withColumn("header", lit(header)).write.parquet(f"{location}/header")
    return Manifest(
        config, _read_header(spark, location).root, group_levels, top_levels
    )


def _write_tree_levels(
    leaves: DataFrame, directory: str, config: MerkleConfig
) -> list[DataFrame]:
    """Write levels until every tree has one node. Roots of shorter trees are carried up unchanged."""

    def write_level(nodes: DataFrame, index: int) -> DataFrame:
        nodes.write.parquet(path := _level_path(directory, index, config))
        return nodes.sparkSession.read.schema(nodes.schema).parquet(path)

    # Add a unique tiebreaker so that any number of duplicate rows can be spread across tasks.
    leaves = checkpoint(leaves.withColumn("copy", monotonically_increasing_id()))
    numbered = number_rows(leaves, ["tree"], ["id", "digest", "copy"], "position")
    levels = [write_level(numbered.table.drop("copy"), 0)]
    (max_position,) = levels[0].agg(F.max("position")).first()
    while max_position:
        levels.append(write_level(_build_parent_level(levels[-1], config), len(levels)))
        max_position //= config.span
    return levels


def _build_parent_level(nodes: DataFrame, config: MerkleConfig) -> DataFrame:
    """Compute the next stored level above `nodes`."""
    block_root = _with_block_levels("element_at(levels, -1)[0]", config)
    return (
        _group_into_blocks(nodes, config)
        .select(*BLOCK_KEYS, block_root)
        .toDF(*NODE_KEYS, "digest")
    )


def _find_mismatches(
    tier: str, level: int, stored: DataFrame, recomputed: DataFrame, keys: list[str]
) -> DataFrame:
    expected = recomputed.select(*keys, col("digest").alias("recomputed"))
    mismatches = stored.join(expected, keys, "full").where("NOT digest <=> recomputed")
    location_cols = f"'{tier}' AS tier", f"{level} AS level", *NODE_KEYS
    return mismatches.selectExpr(*location_cols, "digest AS stored", "recomputed")


def _propagate_proofs(
    levels: list[DataFrame],
    roots: DataFrame,
    targets: DataFrame,
    is_subset: bool,
    config: MerkleConfig,
) -> DataFrame:
    """Add a `proof` to the `targets` in the lowest level by extending the proof of their tree's root.

    Any other columns of `roots` are propagated along with it.
    """
    if len(levels) == 1:
        return targets.join(roots, NODE_KEYS)
    block = expr(f"position div {config.span}")
    nodes = levels[0]
    parents = (
        targets.select("tree", block.alias("position")).distinct()
        if is_subset
        else levels[1]
    )
    if is_subset:
        block_hashes = stage(
            parents.select(xxhash64(*NODE_KEYS).alias("needed"))
        ).side()
        nodes = nodes.join(
            block_hashes, xxhash64("tree", block) == col("needed"), "left_semi"
        )
    parent_proofs = _propagate_proofs(
        levels[1:], roots, parents.select(*NODE_KEYS), is_subset, config
    )
    parent_proofs = parent_proofs.withColumnRenamed("position", "block")

    index_sql = (
        f"int(node.position % {config.span} div int(pow({config.arity}, height)))"
    )
    rank_sql = f"{index_sql} % {config.arity}"
    steps_sql = f"""transform(slice(levels, 1, size(levels) - 1), (level, height) -> named_struct(
        'before', array_join(slice(level, {index_sql} - {rank_sql} + 1, {rank_sql}), ''),
        'after', array_join(slice(level, {index_sql} + 2, {config.arity - 1} - {rank_sql}), '')))"""
    node_steps_sql = (
        f"transform(asked, node -> named_struct('node', node, 'steps', {steps_sql}))"
    )

    target_list = collect_list(struct(*targets.columns)).alias("asked")
    blocks = targets.groupBy("tree", block.alias("block")).agg(target_list)
    for side in (_group_into_blocks(nodes, config), parent_proofs):
        blocks = blocks.join(side.hint("merge"), BLOCK_KEYS)
    inherited_cols = [
        name for name in parent_proofs.columns if name not in (*BLOCK_KEYS, "proof")
    ]
    with_steps = blocks.select(
        *inherited_cols, "proof", inline(_with_block_levels(node_steps_sql, config))
    )
    return with_steps.select(
        "node.*", *inherited_cols, concat("steps", "proof").alias("proof")
    )


def _group_into_blocks(nodes: DataFrame, config: MerkleConfig) -> DataFrame:
    sorted_digests = expr(
        "sort_array(collect_list(struct(position, digest))).digest AS nodes"
    )
    return nodes.groupBy("tree", expr(f"position div {config.span} AS block")).agg(
        sorted_digests
    )


def _with_block_levels(result_sql: str, config: MerkleConfig) -> Column:
    """Evaluate `result_sql` over `levels`: a block's stored nodes and the recomputed levels above.

    Block 0 stops as soon as it has a single node, which is then the root of its tree. Other blocks
    are always hashed for the full stride.
    """
    children_sql = "element_at(levels, -1)"
    parents_sql = f"""transform(sequence(1, size({children_sql}), {config.arity}),
                            i -> sha2(array_join(slice({children_sql}, i, {config.arity}), ''), 256))"""
    merge_sql = f"IF(block = 0 AND size({children_sql}) = 1, levels, concat(levels, array({parents_sql})))"
    heights_sql = f"sequence(1, {config.stride})"
    return expr(
        f"aggregate({heights_sql}, array(nodes), (levels, h) -> {merge_sql}, levels -> {result_sql})"
    )


def _level_path(directory: str, index: int, config: MerkleConfig) -> str:
    return f"{directory}/level-{index * config.stride}"


def _read_header(spark: SparkSession, location: str):
    return (
        spark.read.schema("root string, header string")
        .parquet(f"{location}/header")
        .first()
    )
