"""Tests for sigma clipping against a pure-Python reference implementation."""

import operator
import statistics

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lumatile.operators import clipping, staging
from lumatile.operators.clipping import ClipRule, sigma_clip
from lumatile.operators.sky.coadd import VARIANCE_CLIP_RULE
from lumatile.plans.coadds import TWO_PASS_CLIP_RULE, CONVERGED_CLIP_RULE
from tests.support.compare import assert_same_rows, get_executed_plan, rows_of

RULES = [
    TWO_PASS_CLIP_RULE,
    CONVERGED_CLIP_RULE,
    VARIANCE_CLIP_RULE,
    ClipRule(0.9, None),
]


def reference_clip_stages(values: list[float], rule: ClipRule) -> list[list[float]]:
    """Return the initial samples and those remaining after each pass that rejects outliers."""
    stages = [values]
    while values and (rule.passes is None or len(stages) <= rule.passes):
        stdev = (
            statistics.pstdev
            if rule.population or len(values) == 1
            else statistics.stdev
        )
        mean, threshold = statistics.mean(values), rule.k * stdev(values)
        is_within = operator.le if rule.closed else operator.lt
        values = [v for v in values if is_within(abs(v - mean), threshold)]
        if len(values) == len(stages[-1]):
            break
        stages.append(values)
    return stages


def clip(spark, groups: list[list[float]], rule: ClipRule):
    rows = [(key, v) for key, values in enumerate(groups) for v in values]
    return sigma_clip(spark.createDataFrame(rows, "k int, v double"), ["k"], "v", rule)


@pytest.mark.parametrize("rule", RULES)
def test_matches_reference_with_heavy_tails_and_hot_key(spark, monkeypatch, rule):
    monkeypatch.setattr(clipping, "SHORT_SCAN", 1000)
    rng = np.random.default_rng(1)
    groups = [rng.standard_t(3, n).tolist() for n in [3000, *range(1, 90, 3)]] + [
        [0.1] * 30
    ]
    stages = [reference_clip_stages(values, rule) for values in groups]

    clipped = clip(spark, groups, rule)

    expected = [
        (key, len(s[0]), len(s[-1]), sum(s[-1]), np.mean(s[-1]), len(s) - 1)
        for key, s in enumerate(stages)
        if s[-1]
    ]
    assert_same_rows(clipped.groups(), expected)
    expected_rejects = [
        (key, pass_no, v)
        for key, s in enumerate(stages)
        for pass_no in range(1, len(s))
        for v in s[pass_no - 1]
        if not s[pass_no] or not min(s[pass_no]) <= v <= max(s[pass_no])
    ]
    assert rows_of(clipped.rejects(), "k", "pass_no", "v") == sorted(expected_rejects)
    remaining_counts = clipped.samples_left()
    assert remaining_counts == [
        sum(len(s[: i + 1][-1]) for s in stages) for i in range(len(remaining_counts))
    ]
    assert remaining_counts[-1] == sum(len(s[-1]) for s in stages)


@pytest.mark.parametrize("rule", [TWO_PASS_CLIP_RULE, CONVERGED_CLIP_RULE])
def test_five_sigma_rejection_requires_27_samples(spark, rule):
    groups = [[1e9, 0.0] + [1.0] * (n - 2) for n in (26, 27)]
    clipped_df = clip(spark, groups, rule).groups()
    assert rows_of(clipped_df, "n_samples", "n_used") == [(26, 26), (27, 26)]


def test_keeps_sample_on_inclusive_bound(spark):
    groups = [[outlier] + [0.1] * 25 for outlier in (0.3, 7.7, 1e5)]
    assert (
        rows_of(clip(spark, groups, CONVERGED_CLIP_RULE).groups(), "n_used")
        == [(26,)] * 3
    )


def test_empty_input(spark):
    clipped = clip(spark, [], TWO_PASS_CLIP_RULE)
    assert clipped.samples_left() == [0, 0, 0]
    assert clipped.groups().isEmpty() and clipped.rejects().isEmpty()


@given(st.integers(0, 2**32 - 1), st.integers(0, 200), st.sampled_from(RULES))
def test_single_array_clipping_matches_reference(seed, size, rule):
    values = np.random.default_rng(seed).standard_t(2, size)
    assert (
        rule.survivors(values).tolist()
        == reference_clip_stages(values.tolist(), rule)[-1]
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark, settings):
    settings(staging.BROADCAST_BYTES_CONF_KEY, 8000)
    probe_df = spark.range(20_000).selectExpr(
        "int(id div 100) AS x", "int(id % 100) AS y"
    )
    build_df = probe_df.where("y < 2").selectExpr("bigint(x) AS x", "y")
    candidates = rows_of(staging.bloom_prefilter(probe_df, build_df, 400, ["x", "y"]))
    assert set(rows_of(build_df)) <= set(candidates) and len(candidates) < 2000


def test_uses_bloom_filter_for_many_outlier_groups_and_combines_hot_keys(
    spark, settings, monkeypatch
):
    settings(staging.BROADCAST_BYTES_CONF_KEY, 1000)
    monkeypatch.setattr(staging, "HOT_KEY_ROWS", 100)
    rng = np.random.default_rng(3)
    groups = [
        [*rng.uniform(size=n).tolist(), 1e3 * (n % 3 == 0)] for n in range(40, 130)
    ]
    rejects_df = clip(spark, groups, TWO_PASS_CLIP_RULE).rejects()
    assert "sieve" in get_executed_plan(rejects_df)
    expected = [(key, 1, 1e3) for key, values in enumerate(groups) if values[-1]]
    assert rows_of(rejects_df, "k", "pass_no", "v") == expected
