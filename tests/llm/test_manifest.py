"""Tests for Merkle manifests against full reference trees built in pure Python."""

from dataclasses import replace
from hashlib import sha256
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit

from lumatile.llm.manifest import (
    MerkleConfig,
    audit_report,
    build_manifest,
    compute_root_from_proof,
    open_manifest,
)
from tests.llm.samples import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support.compare import rows_of

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
# Group sizes near powers of two, with keys that are easy to conflate (null vs. empty, case, Unicode).
ROW_COUNTS_BY_LANG = {None: 3, "": 1, "en": 65, "EN": 16, "é": 17, "￿": 2, "😀": 5}
ROWS = [
    (
        7 * i - 40,
        (None, "", "-")[i % 3],
        lang,
        -i if i % 5 else None,
        EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)],
    )
    for i, lang in enumerate(
        lang for lang, size in ROW_COUNTS_BY_LANG.items() for _ in range(size)
    )
]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[list]]:
    """Return the root hash and each leaf's proof path of left and right siblings per level."""
    paths, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, position in zip(paths, positions):
            start = position - position % arity
            path.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + arity]),
                )
            )
        nodes = [digest(*nodes[i : i + arity]) for i in range(0, len(nodes), arity)]
        positions = [position // arity for position in positions]
    return nodes[0], paths


def reference_audit_report(
    manifest_rows: list[tuple], audited_rows: list[tuple], arity: int = 2
) -> list[tuple]:
    """Return the expected `audit_report` rows for `audited_rows` against a manifest of `manifest_rows`."""
    present_rows = set(audited_rows)
    unlisted_rows = set(audited_rows) - set(manifest_rows)

    def sort_key(row: tuple) -> tuple:
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0],
            compute_leaf_hash(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(manifest_rows, key=sort_key), lambda row: row[2])
    ]
    trees = [
        build_merkle_tree([compute_leaf_hash(row) for row in group], arity)
        for group in groups
    ]
    root, subroot_paths = build_merkle_tree([subroot for subroot, _ in trees], arity)
    report = []
    for group, (subroot, paths), subroot_path in zip(groups, trees, subroot_paths):
        for row, path in zip(group, paths):
            same_id_hashes = (
                compute_leaf_hash(other)
                for other in unlisted_rows
                if other[0] == row[0]
            )
            computed_hash = (
                compute_leaf_hash(row)
                if row in present_rows
                else min(same_id_hashes, default=None)
            )
            for left, right in path + subroot_path:
                computed_hash = computed_hash and digest(left, computed_hash, right)
            proof_hash = digest(*(left + right for left, right in path + subroot_path))
            report.append(
                (
                    row[0],
                    compute_leaf_hash(row),
                    subroot,
                    root,
                    proof_hash,
                    computed_hash,
                    computed_hash == root,
                )
            )
    return sorted(report, key=repr)


def collect_audit_report(manifest, docs) -> list[tuple]:
    return sorted(map(tuple, audit_report(manifest, docs).collect()), key=repr)


@pytest.mark.parametrize(("arity", "stride"), [(2, 4), (3, 2)])
def test_proofs_match_reference_and_detect_changes(spark, output, arity, stride):
    def corrupt_row(row: tuple) -> tuple | None:
        """Drop, modify or keep a row based on its id, to simulate data corruption."""
        bucket = (row[0] or 1) % 9
        return None if bucket == 0 else (*row[:4], f"{row[4]}!") if bucket == 1 else row

    rows = [
        *ROWS,
        *[ROWS[20]] * 3,
        (*ROWS[29][:4], "same id"),
        (None, "s", "en", 1, "no id"),
    ]
    docs = with_clashing_columns(spark.createDataFrame(rows, SCHEMA)).withColumn(
        "tree", lit(1)
    )
    manifest = build_manifest(docs, output, MerkleConfig(arity=arity, stride=stride))

    audited_rows = [*filter(None, map(corrupt_row, rows))]
    assert collect_audit_report(
        manifest, spark.createDataFrame(audited_rows, SCHEMA)
    ) == reference_audit_report(rows, audited_rows, arity)


def test_manifest_stores_levels_at_stride_and_proves_individual_rows(spark, output):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    build_manifest(docs, output, MerkleConfig(stride=3))
    manifest = open_manifest(spark, output)

    levels = {path.name for path in Path(output, "groups").iterdir()}
    assert levels == {"level-0", "level-3", "level-6", "level-9"}
    assert sum(level.count() for level in manifest.groups[1:]) < len(ROWS) / 3

    ids = [ROWS[3][0], ROWS[68][0], 10**9]
    proofs_df = manifest.proofs(spark.createDataFrame(zip(ids * 2), "doc_id long"))
    computed_roots_df = proofs_df.select(
        "doc_id", compute_root_from_proof(col("leaf"), col("proof"))
    )
    assert manifest.root == reference_audit_report(ROWS, ROWS)[0][3]
    assert rows_of(computed_roots_df) == [(doc_id, manifest.root) for doc_id in ids[:2]]

    new_row = (10**9, "s", "en", 3, "new")
    extended_docs = docs.union(spark.createDataFrame([new_row] * 2, SCHEMA))
    assert rows_of(manifest.unlisted(extended_docs)) == [
        (new_row[0], compute_leaf_hash(new_row))
    ]


def test_incremental_update_matches_full_rebuild(spark, tmp_path):
    rows = [*ROWS, *[ROWS[20]] * 3, (None, "s", "en", 1, "no id")]
    old_manifest = build_manifest(
        spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/old", MerkleConfig(stride=4)
    )
    # Move one row to a new group, insert another twice, and delete a group's only row.
    inserted_rows = [
        (ROWS[20][0], "s", "fr", 2, "moved"),
        *[(10**9, None, "en", None, None)] * 2,
    ]
    deleted_ids = [ROWS[3][0], ROWS[20][0], None, -999]
    deletes_df = spark.createDataFrame(zip(deleted_ids * 2), "doc_id long")
    inserts_df = with_clashing_columns(spark.createDataFrame(inserted_rows, SCHEMA))

    old_manifest.revised(inserts_df, f"{tmp_path}/a", deletes_df)

    current_rows = [row for row in rows if row[0] not in deleted_ids] + inserted_rows
    new_manifest = open_manifest(spark, f"{tmp_path}/a")
    docs = spark.createDataFrame(current_rows, SCHEMA)
    assert collect_audit_report(new_manifest, docs) == reference_audit_report(
        current_rows, current_rows
    )
    assert (
        old_manifest.revised(docs.limit(0), f"{tmp_path}/b").root
        == old_manifest.root
        != new_manifest.root
    )


def test_locates_corrupted_manifest_nodes(spark, output):
    manifest = build_manifest(
        spark.createDataFrame(ROWS, SCHEMA), output, MerkleConfig(stride=4)
    )
    assert manifest.damage().isEmpty()

    # Corrupt the manifest: modify one leaf, drop one block of leaves, and forge the root.
    leaves_df, *upper_levels = manifest.groups
    corrupted_digest = expr(
        "if(tree = '=en' AND position = 37, sha2('forged', 256), digest)"
    )
    leaves_df = leaves_df.withColumn("digest", corrupted_digest).where(
        "tree != '=é' OR position < 16"
    )
    mismatches_df = replace(
        manifest, root=digest("forged"), groups=[leaves_df, *upper_levels]
    ).damage()

    result_df = mismatches_df.selectExpr(
        "tier", "level", "tree", "position", "recomputed IS NULL AS lost"
    )
    assert rows_of(result_df) == [
        ("crown", 4, "", 0, False),
        ("groups", 4, "=en", 2, False),
        ("groups", 4, "=é", 1, True),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, "s", "en", 5, "é" * 2_000_000)]], ids=["none", "one"]
)
def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark, output, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    manifest = build_manifest(docs, output)
    assert manifest.root == (compute_leaf_hash(rows[0]) if rows else None)
    assert collect_audit_report(manifest, docs) == (
        rows and reference_audit_report(rows, rows)
    )
    assert manifest.damage().isEmpty()


def test_config_rejects_oversized_blocks():
    with pytest.raises(ValueError):
        MerkleConfig(arity=16, stride=6)
