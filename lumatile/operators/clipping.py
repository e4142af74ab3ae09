"""Iterative sigma clipping for groups of any size.

Each pass keeps the samples within k standard deviations of their group's mean, so the only state
needed per group is an interval. A pass is therefore a plain aggregation, and no group is ever
sorted or collected.

A group whose min and max lie inside its interval has converged (`settled`): no pass will remove
any more samples, so its aggregate is final. Only the samples of the few unconverged (`contested`)
groups are processed again.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lumatile.operators.staging import (
    StagedTable,
    aggregate_cells,
    checkpoint,
    broadcast_if_small,
    lookup,
    bloom_prefilter,
    skew_aware_join,
    stage,
)

# Checkpoint the unconverged samples only if that shrinks later scans by a factor of WORTH_COPYING
# or more, and those scans read at least SHORT_SCAN samples, enough to justify an extra job.
WORTH_COPYING, SHORT_SCAN = 4, 1 << 22


@dataclass(frozen=True)
class ClipRule:
    """Keep samples within `k` standard deviations of the mean, for `passes` iterations.

    If `passes` is None, iterate until convergence. An open interval drops single-sample and
    constant groups; a `closed` one keeps them. Uses the sample standard deviation unless
    `population` is set.
    """

    k: float
    passes: int | None
    closed: bool = False
    population: bool = False

    def within(self, value: str, low: str, high: str) -> str:
        op = "<=" if self.closed else "<"
        return f"({low} {op} {value} AND {value} {op} {high})"

    def survivors(self, values: np.ndarray) -> np.ndarray:
        """Clip a single in-memory array, such as an image plane, and return the retained values."""
        for _ in count() if self.passes is None else range(self.passes):
            if not values.size or values.min() == values.max():
                return values if self.closed else values[:0]
            distance = np.abs(values - values.mean())
            threshold = self.k * values.std(ddof=0 if self.population else 1)
            is_inlier = distance <= threshold if self.closed else distance < threshold
            if is_inlier.all():
                break
            values = values[is_inlier]
        return values


@dataclass(frozen=True)
class ClipResult:
    """The result of `sigma_clip`. `verdicts[i]` holds the per-group statistics of pass i + 1."""

    samples: DataFrame
    by: list[str]
    value: str
    rule: ClipRule
    verdicts: list[StagedTable]

    def groups(self) -> DataFrame:
        """Return n_samples, n_used, total, mean and n_rounds for each group with retained samples.

        total and mean cover the retained samples; n_rounds counts the passes that removed any.
        """
        converged = self._all_verdicts().where("fate = 'settled'")
        return converged.selectExpr(
            *self.by,
            "n_samples",
            "n AS n_used",
            "total",
            "mean",
            "pass_no - 1 AS n_rounds",
        )

    def rejects(self) -> DataFrame:
        """Return the rejected samples with the pass_no, mean and deviation of the rejecting pass."""
        clipped_groups = self._all_verdicts().where("fate != 'settled'")
        bounds = ["entry_low", "entry_high", "low", "high"]
        clipped_groups = clipped_groups.select(
            *self.by, "pass_no", "mean", "deviation", *bounds
        )
        n_clipped_groups = sum(
            stats.rows - stats.metrics["settled"] for stats in self.verdicts
        )
        candidates = bloom_prefilter(
            self.samples, clipped_groups, n_clipped_groups, self.by
        )
        in_entry_bounds = self.rule.within(self.value, "entry_low", "entry_high")
        in_clip_bounds = self.rule.within(self.value, "low", "high")
        joined = lookup(
            candidates, broadcast_if_small(clipped_groups, n_clipped_groups), self.by
        )
        return joined.where(f"{in_entry_bounds} AND NOT {in_clip_bounds}").drop(*bounds)

    def samples_left(self) -> list[int]:
        """Return the number of samples at the start and after each pass."""
        counts, n_converged = [], 0
        for stats in self.verdicts:
            counts.append(n_converged + stats.metrics["samples"])
            n_converged += stats.metrics["settled_samples"]
        return counts + [n_converged] * (
            (self.rule.passes or len(counts)) + 1 - len(counts)
        )

    def _all_verdicts(self) -> DataFrame:
        return reduce(DataFrame.unionByName, (stats.table for stats in self.verdicts))


def sigma_clip(
    samples: DataFrame, by: Sequence[str], value: str, rule: ClipRule
) -> ClipResult:
    """Sigma-clip the column `value`, which must hold finite doubles, grouped by the `by` columns."""
    by = list(by)
    source = samples.select(*by, value)
    pass_stats = [_evaluate_clip_pass(source, by, value, rule, 1)]
    source_size = pass_stats[0].metrics["samples"]

    while pass_stats[-1].metrics["contested"]:
        previous = pass_stats[-1]
        pass_no = len(pass_stats) + 1
        intervals = previous.table.where("fate = 'contested'").selectExpr(
            *by,
            "n_samples",
            "low AS entry_low",
            "high AS entry_high",
            "n_samples AS load",
        )
        unconverged = StagedTable(intervals, previous.metrics["contested"], {})
        candidates = bloom_prefilter(
            source, intervals.drop("load"), unconverged.rows, by
        )
        remaining = skew_aware_join(
            candidates, unconverged, by, [value], join=lookup
        ).where(rule.within(value, "entry_low", "entry_high"))
        has_more_passes = rule.passes is None or pass_no <= rule.passes
        checkpoint_threshold = max(
            previous.metrics["contested_samples"] * WORTH_COPYING, SHORT_SCAN
        )
        if has_more_passes and source_size >= checkpoint_threshold:
            remaining = checkpoint(remaining)
            source = remaining.select(*by, value)
            source_size = previous.metrics["contested_samples"]
        pass_stats.append(_evaluate_clip_pass(remaining, by, value, rule, pass_no))
    return ClipResult(samples, by, value, rule, pass_stats)


def _evaluate_clip_pass(
    samples: DataFrame, by: list[str], value: str, rule: ClipRule, pass_no: int
) -> StagedTable:
    """Aggregate the input samples of a pass and determine each group's convergence status."""
    if pass_no == 1:
        state_exprs = ["count(*)", "double('-inf')", "double('inf')"]
    else:
        state_exprs = ["max(n_samples)", "max(entry_low)", "max(entry_high)"]
    aggregates = {
        **dict(zip(("n_samples", "entry_low", "entry_high"), state_exprs, strict=True)),
        "n": "count(*)",
        "total": f"sum({value})",
        "spread": f"stddev_{'pop' if rule.population else 'samp'}({value})",
        "least": f"min({value})",
        "greatest": f"max({value})",
    }
    agg_columns = [expr(f"{e} AS {name}") for name, e in aggregates.items()]
    # In later passes, either there are few groups or the join has already co-located their samples.
    if pass_no == 1:
        groups = aggregate_cells(samples, by, *agg_columns)
    else:
        groups = samples.groupBy(*by).agg(*agg_columns)
    # Detect constant groups by comparing min and max, because sums accumulate rounding error.
    groups = groups.selectExpr(
        "*",
        "if(least = greatest, least, total / n) AS mean",
        "if(least = greatest AND n > 1, 0D, spread) AS deviation",
    ).selectExpr(
        "*",
        f"greatest(entry_low, mean - {rule.k}D * coalesce(deviation, 0D)) AS low",
        f"least(entry_high, mean + {rule.k}D * coalesce(deviation, 0D)) AS high",
    )

    # Upper bound on the squared z-score of any sample in a group of size n.
    max_z_squared = "n - 1D" if rule.population else "pow(n - 1, 2) / n"
    too_few_samples = f"{max_z_squared} {'<=' if rule.closed else '<'} {rule.k**2}D"
    passes_exhausted = rule.passes is not None and pass_no > rule.passes
    status_expr = f"""CASE WHEN {passes_exhausted} THEN 'settled'
                    WHEN least = greatest THEN if({rule.closed}, 'settled', 'emptied')
                    WHEN {too_few_samples} THEN 'settled'
                    WHEN {rule.within("least", "low", "high")}
                     AND {rule.within("greatest", "low", "high")} THEN 'settled'
                    ELSE 'contested' END"""
    classified = groups.selectExpr(
        "*", f"{pass_no} AS pass_no", f"{status_expr} AS fate"
    )
    return stage(
        classified.drop("spread", "least", "greatest"),
        settled=expr("count_if(fate = 'settled')"),
        contested=expr("count_if(fate = 'contested')"),
        samples=expr("coalesce(sum(n), 0)"),
        settled_samples=expr("coalesce(sum(if(fate = 'settled', n, 0)), 0)"),
        contested_samples=expr("coalesce(sum(if(fate = 'contested', n, 0)), 0)"),
    )
