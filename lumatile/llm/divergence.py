"""Audit vocabulary divergence between the sources of a corpus, and find the terms that drive it.

Terms are counted map-side, so only counts are shuffled. Each shard emits a term once per source,
regardless of its frequency, so neither frequent terms nor large sources become hot keys.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    row_number,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from lumatile.llm.batches import text_of
from lumatile.llm.term_sort import SHARD_BYTES, count_terms
from lumatile.operators.arrow import map_groups
from lumatile.operators.groups import SaltedGroups
from lumatile.operators.staging import StagedTable, checkpoint, skew_aware_join, stage

GROUP = ["lang", "source"]
# Term probabilities are fixed-point integers that sum to approximately this value.
FIXED_POINT_SCALE = 10**9
MAX_CELLS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class AuditConfig:
    """Settings for the divergence audit.

    A term is kept if it occurs in at least `min_docs` documents of its language, and up to
    `top_terms` terms are reported per source. The other fields only control partitioning: the bytes
    of text per shard, the maximum number of partial sums per task, and the approximate number of
    differences that each task accumulates.
    """

    min_docs: int = 3
    top_terms: int = 200
    shard_bytes: int = SHARD_BYTES
    sums_per_task: int = 1 << 20
    steps_per_task: int = 1 << 23


def source_divergence(
    docs: DataFrame,
    config: AuditConfig = AuditConfig(),
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> DataFrame:
    """Compare each source with the other sources of its language, and with the language as a whole.

    For a source or language with total count N, each of the V kept terms has the scaled probability
    p = 1 + floor(10^9 * (count + 1) / (N + V)). Its chi-square distance from a probability q is
    floor((p - q)^2 / q). Both are computed exactly. The output columns are `lang`, `source`,
    `part`, `item`, `value` and `rank`:

    * For part `pair`, the item is another source and the value is the distance over all terms.
    * For part `term`, the items are the top terms that occur in the source and are overrepresented
      relative to its language, and the value is the term's distance.

    Ranks start at 1 in descending order of value, with ties broken by the item's byte order. A null
    text, language or source is treated as empty, and sources with no terms are still compared.
    Every row counts as a document, including duplicates, and text is never truncated. Other columns
    are ignored. Empty input returns no rows.
    """
    return _compare(*_count_terms_by_shard(docs, config, text, lang, source), config)


def term_counts(
    docs: DataFrame,
    config: AuditConfig = AuditConfig(),
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> DataFrame:
    """Return the statistics an audit needs: `lang`, `source`, `term`, `count` and `n_docs`.

    No terms are filtered out, since a rare term may become frequent as the corpus grows. Each
    source also gets a row with a null term, a count of 0 and its document count in `n_docs`. Nulls
    and duplicates are handled as in `source_divergence`.
    """
    shard_counts, groups = _count_terms_by_shard(docs, config, text, lang, source)
    totals = checkpoint(shard_counts.groupBy(*GROUP, "term").agg(*_sum_count_columns()))
    salted_sources = SaltedGroups(totals, GROUP, ["term"])
    with_names = salted_sources.join(salted_sources.summary().join(groups.table, GROUP))
    terms = with_names.selectExpr("lang", "name AS source", "term", "count", "n_docs")
    return terms.union(groups.table.selectExpr("lang", "name", "NULL", "0L", "load"))


def divergence_from_counts(
    counts: DataFrame, config: AuditConfig = AuditConfig()
) -> DataFrame:
    """Compute the `source_divergence` of a corpus from the union of its parts' `term_counts`.

    This allows incremental audits of a growing corpus, reading only the new documents.
    """
    renamed = counts.selectExpr("lang", "source AS name", "term", "count", "n_docs")
    with_ids, groups = _assign_source_ids(renamed, "term")
    return _compare(with_ids.where("term IS NOT NULL"), groups, config)


def _count_terms_by_shard(
    docs: DataFrame, config: AuditConfig, *columns: str
) -> tuple[DataFrame, StagedTable]:
    """Return per-shard term counts keyed by source id, and the lookup table for those ids."""
    rows = docs.select(*map(text_of, columns)).toDF("text", "lang", "name")
    with_ids, groups = _assign_source_ids(rows, "text")
    schema = "lang string, source int, term string, count long, n_docs long"
    count_partition = partial(count_terms, shard_bytes=config.shard_bytes)
    return with_ids.select(*GROUP, "text").mapInArrow(count_partition, schema), groups


def _assign_source_ids(rows: DataFrame, salt_col: str) -> tuple[DataFrame, StagedTable]:
    """Add a `source` column with the index of each row's source `name` within its language."""
    source_id = row_number().over(Window.partitionBy("lang").orderBy("name")) - 1
    groups = stage(
        rows.groupBy("lang", "name")
        .agg(F.count("*").alias("load"))
        .withColumn("source", source_id),
        longest=expr("coalesce(max(greatest(length(lang), length(name))), 0)"),
        most=expr("coalesce(max(source), 0) + 1"),
    )
    max_key_length = groups.metrics["longest"]
    return (
        skew_aware_join(rows, groups, ["lang", "name"], [salt_col], max_key_length),
        groups,
    )


def _compare(counts: DataFrame, groups: StagedTable, config: AuditConfig) -> DataFrame:
    terms = checkpoint(_filter_frequent_terms(counts, config))
    languages = stage(_compute_language_totals(terms, groups.table))

    max_width = max(groups.metrics["longest"], groups.metrics["most"])
    term_probs = skew_aware_join(
        terms, languages, ["lang"], ["term"], max_width
    ).select(
        *("lang", "term", "sources", "n_entries"),
        size("masses").alias("n_sources"),
        zip_with(
            "counts", "sources", lambda n, s: _scaled_probability(n, col("masses")[s])
        ).alias("shares"),
        _scaled_probability(col("total"), col("mass")).alias("usual"),
    )

    source_names = groups.table.select(*GROUP, "name")
    pairs = _compute_pairwise_distances(term_probs, languages.table, config)
    pairs = pairs.join(source_names.toDF("lang", "other", "item"), ["lang", "other"])
    top_terms = _rank_items(_compute_term_distances(term_probs), "term").where(
        col("rank") <= config.top_terms
    )
    report = _rank_items(pairs, "pair").union(top_terms).join(source_names, GROUP)
    return report.selectExpr("lang", "name AS source", "part", "item", "value", "rank")


def _sum_count_columns() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("count", "n_docs")]


def _filter_frequent_terms(counts: DataFrame, config: AuditConfig) -> DataFrame:
    """Return one row per language and frequent term, with its `sources` and their `counts`."""
    sums = _sum_count_columns()
    # Counts are already pre-aggregated per shard, and this one shuffle serves both aggregations.
    by_source = (
        counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(*sums)
    )
    entries = collect_list(struct("source", "count")).alias("entries")
    by_term = by_source.groupBy("lang", "term").agg(entries, *sums)
    return by_term.where(col("n_docs") >= config.min_docs).selectExpr(
        "lang",
        "term",
        "count AS total",
        "entries.source AS sources",
        "entries.count AS counts",
    )


def _compute_language_totals(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute each language's vocabulary size V (`load`), N + V (`mass`) and per-source `masses`."""
    entries = terms.selectExpr(
        "lang", "posexplode(arrays_zip(sources, counts)) AS (i, entry)"
    )
    source_totals = entries.groupBy("lang", col("entry.sources").alias("source")).agg(
        F.sum("entry.counts").alias("n"),
        F.count("*").alias("terms"),
        count_if(expr("i = 0")),
    )
    sources = groups.join(
        source_totals.toDF(*GROUP, "n", "terms", "firsts"), GROUP, "left"
    ).fillna(0)
    language_totals = sources.groupBy("lang").agg(
        F.sum("firsts").alias("load"),
        F.sum("terms").alias("n_entries"),
        F.sum("n").alias("n"),
        expr("sort_array(collect_list(struct(source, n))).n AS by_source"),
    )
    masses_expr = "transform(by_source, own -> own + load) AS masses"
    return language_totals.selectExpr(
        "lang", "load", "n_entries", "n + load AS mass", masses_expr
    )


def _scaled_probability(count: Column, denominator: Column) -> Column:
    """Return a smoothed fixed-point probability, using decimals only if a long would overflow."""
    fits_long = count < (1 << 63) // FIXED_POINT_SCALE - 1
    decimal_count = (count + 1).cast("decimal(19, 0)")
    as_long, as_decimal = (
        call_function("div", n * FIXED_POINT_SCALE, denominator)
        for n in (count + 1, decimal_count)
    )
    return 1 + when(fits_long, as_long).otherwise(as_decimal)


def _compute_term_distances(term_probs: DataFrame) -> DataFrame:
    explode_expr = "inline(arrays_zip(sources, shares)) AS (source, own)"
    overrepresented = term_probs.selectExpr(
        "lang", "term AS item", "usual", explode_expr
    ).where("own > usual")
    return overrepresented.selectExpr(
        *GROUP, "item", "(own - usual) * (own - usual) div usual AS value"
    )


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*GROUP).orderBy(desc("value"), "item"))
    return items.select(
        *GROUP, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _compute_pairwise_distances(
    term_probs: DataFrame, languages: DataFrame, config: AuditConfig
) -> DataFrame:
    """Compute each source's distance from every `other`, without a row per term and source pair.

    Each task handles one hash bucket (`lot`) of a language's terms and one `block` of its sources,
    and accumulates into a fixed-size matrix. It receives only the terms that occur in its block.
    """
    partitioning = {
        "width": expr(f"int(greatest({config.sums_per_task} div n_sources, 1))"),
        "lots": expr(
            f"1 + n_entries * least(width, n_sources) div {config.steps_per_task}"
        ),
    }
    terms = term_probs.withColumns(partitioning).selectExpr(
        *("lang", "sources", "shares", "pmod(xxhash64(term), lots) AS lot"),
        "explode(array_distinct(transform(sources, s -> s div width))) AS block",
    )
    floors = transform(
        "masses", lambda mass: _scaled_probability(lit(0), greatest(mass, lit(1)))
    )
    headers = (
        languages.withColumns({"n_sources": size("masses"), "floors": floors})
        .withColumns(partitioning)
        .selectExpr(
            "lang", "load", "floors", "width", "explode(sequence(0, lots - 1)) AS lot"
        )
        .selectExpr("*", "explode(sequence(0, (size(floors) - 1) div width)) AS block")
    )
    task_rows = terms.withColumn("is_term", lit(True)).unionByName(
        headers, allowMissingColumns=True
    )
    schema = "source array<int>, other array<int>, value array<long>"
    partial_sums = map_groups(
        task_rows, ["lang", "block", "lot"], _accumulate_distances, schema, ["is_term"]
    )
    exploded = partial_sums.selectExpr(
        "lang", "inline(arrays_zip(source, other, value))"
    )
    pairs = exploded.where("source != other").groupBy(*GROUP, "other")
    return pairs.agg(F.sum("value").alias("value"))


def _accumulate_distances(rows: Iterator[tuple]) -> Iterable[tuple]:
    """Accumulate partial pairwise distances for one term bucket and source block.

    A term missing from a source gets that source's floor, the smoothed probability of a zero count.
    The first bucket therefore starts from the baseline distance with all terms missing, and each
    term adjusts only the pairs in which at least one source contains it.
    """
    header = next(rows)
    floors = header.floors
    all_sources = np.arange(len(header.floors))
    block = all_sources[header.block * header.width :][: header.width]
    # Distances in both directions: from the block to all sources, and from all sources to the block.
    baseline = _chi_square_distance(floors[block, None], floors), _chi_square_distance(
        floors, floors[block, None]
    )
    forward = baseline[0] * (header.load if header.lot == 0 else 0)
    reverse = np.zeros_like(baseline[1])

    for terms in batched(rows, max(MAX_CELLS_PER_BATCH // len(floors), 1)):
        present = np.zeros((len(terms), len(floors)), bool)
        probs = np.tile(floors, (len(terms), 1))
        term_indices = np.repeat(
            np.arange(len(terms)), [len(term.sources) for term in terms]
        )
        cells = term_indices, np.concatenate([term.sources for term in terms])
        present[cells], probs[cells] = True, np.concatenate(
            [term.shares for term in terms]
        )
        for row in np.flatnonzero(present[:, block].any(axis=0)):
            mask = present[:, block[row]]
            all_probs = probs[mask]
            source_probs = probs[mask, block[row], None]
            forward[row] += (
                _chi_square_distance(source_probs, all_probs) - baseline[0][row]
            ).sum(axis=0)
            reverse[row] += (
                (_chi_square_distance(all_probs, source_probs) - baseline[1][row])
                * ~present[mask]
            ).sum(axis=0)

    block_ids, other_ids = np.meshgrid(block, all_sources, indexing="ij")
    return (block_ids, other_ids, forward), (other_ids, block_ids, reverse)


def _chi_square_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q
