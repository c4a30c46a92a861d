"""Test histogram-based quantile cuts, thresholds and ROC AUC against brute-force references."""

import math
import random
import sys
from bisect import bisect_right

import pytest

from tests import brute_force
from tests.helpers import create_df, collect_sorted_rows
from txnlens.operators import buckets, histogram
from txnlens.operators.frames import aggregate, project
from txnlens.operators.roc import area_under_roc, estimate_area_under_roc
from txnlens.operators.thresholds import best_binary_splits, best_f1_threshold
from txnlens.schema import Features

DISTRIBUTIONS = {
    "long_tail": lambda rng: rng.lognormvariate(8, 3),
    "mostly_zero": lambda rng: rng.choice([0.0, -0.0, 0.0, rng.random()]),
    "crowded": lambda rng: 1 + rng.random() * 1e-11,
    "both_signs": lambda rng: rng.gauss(0, 1),
    "huge": lambda rng: rng.uniform(-1, 1) * sys.float_info.max,
    "subnormal": lambda rng: rng.randrange(-99, 99) * 1e-320,
    "constant": lambda rng: 5.0,
    None: lambda rng: float(rng.randrange(4)),
}


@pytest.fixture(scope="module")
def samples():
    """Return (value, label) pairs per distribution, with fraud more likely at higher values."""
    rng = random.Random(3)
    sorted_values = {
        name: sorted(sampler(rng) for _ in range(400))
        for name, sampler in DISTRIBUTIONS.items()
    }
    return {
        name: [(value, int(rng.random() < i / 700)) for i, value in enumerate(values)]
        for name, values in sorted_values.items()
    }


@pytest.fixture
def shapes(spark, samples):
    rows = [(name, *pair) for name, pairs in samples.items() for pair in pairs]
    return create_df(spark, "shape string, x double, isfraud int", rows)


@pytest.fixture(params=["usual_limits", "tight_limits"])
def any_limits(request):
    if request.param == "tight_limits":
        request.getfixturevalue("tight_limits")


@pytest.mark.parametrize(
    ("values", "k", "cuts"),
    [
        (range(1, 11), 5, [2, 4, 6, 8]),
        ([0] * 7 + [1, 2, 3], 5, [0, 1]),
        ([5] * 8, 4, [5]),
        ([1, 2, 3, 4, None, math.nan, math.inf], 2, [2]),
        ([None], 2, []),
    ],
)
def test_fit_cuts_returns_expected_values(spark, values, k, cuts):
    df = create_df(spark, "x double", [(value,) for value in values])
    assert buckets.fit_cuts(df, ["x"], k) == {"x": cuts}


def test_boundary_value_is_assigned_to_upper_bucket(spark):
    df = create_df(spark, "x double", [(x,) for x in (1, 2, 3, 4, None, math.nan)])
    subsets = [
        collect_sorted_rows(buckets.bucket_subset(df, "x", bucket, k=2))
        for bucket in (0, 1, 2)
    ]
    assert subsets == [[(1,)], [(2,), (3,), (4,)], []]


@pytest.mark.usefixtures("any_limits")
def test_exact_cuts_match_brute_force(shapes, samples):
    bucket_ranges = (
        buckets.fit_bucket_ranges(shapes, ["x"], 7, ["shape"])
        .filter("bucket > 0")
        .collect()
    )
    for name, pairs in samples.items():
        cuts = sorted(row.observed_min for row in bucket_ranges if row.shape == name)
        assert cuts == brute_force.cuts([x for x, _ in pairs], 7), name


@pytest.mark.usefixtures("any_limits")
def test_quantile_buckets_are_assigned_per_group(shapes, samples):
    cuts = {
        name: brute_force.cuts([x for x, _ in pairs], 4)
        for name, pairs in samples.items()
    }
    bucketed_rows = buckets.quantile_buckets(
        shapes, ["x"], 4, keep=["x"], by=["shape"]
    ).collect()
    assert len(bucketed_rows) == shapes.count()
    assert all(
        row.bucket == bisect_right(cuts[row.shape], row.x) for row in bucketed_rows
    )


def test_approximate_cuts_are_within_error_bound(shapes, samples):
    bucket_ranges = buckets.fit_bucket_ranges(
        shapes, ["x"], 10, ["shape"], relative_error=0.03
    ).collect()
    for name, pairs in samples.items():
        sorted_values = [x for x, _ in pairs]
        cuts = [
            row.observed_min
            for row in bucket_ranges
            if row.shape == name and row.bucket > 0
        ]
        assert len(cuts) <= 9
        for rank in range(40, 400, 40):
            assert (
                min(
                    brute_force.compute_rank_error(sorted_values, cut, rank)
                    for cut in cuts
                )
                <= 12
            ), name


@pytest.mark.usefixtures("any_limits")
def test_best_binary_splits_match_brute_force(shapes, samples):
    splits = best_binary_splits(shapes, Features(("x",)), ["shape"]).collect()
    actual = {row.shape: (row.threshold, row.gain) for row in splits}
    assert {name: actual.get(name) for name in samples} == {
        name: brute_force.best_threshold(pairs) for name, pairs in samples.items()
    }


@pytest.mark.usefixtures("any_limits")
def test_best_f1_thresholds_match_brute_force(shapes, samples):
    def compute_f1(pairs, threshold):
        alerts = [label for score, label in pairs if score >= threshold]
        return round(
            2 * sum(alerts) / (len(alerts) + sum(label for _, label in pairs)), 9
        )

    actual = dict(
        collect_sorted_rows(
            best_f1_threshold(shapes, "x", ["shape"]), "shape", "threshold"
        )
    )
    assert actual == {
        name: max((compute_f1(p, x), x) for x, _ in p)[1] for name, p in samples.items()
    }


def test_threshold_separates_adjacent_doubles(spark):
    lower = math.nextafter(1.0, 2)
    upper = math.nextafter(lower, 2)
    df = create_df(spark, "x double, isfraud int", [(lower, 0), (upper, 1)])
    split = best_binary_splits(df, Features(("x",))).first()
    assert lower <= split.threshold < upper
    assert split.gain == 1


def test_roc_auc_matches_brute_force(shapes, samples):
    expected = {name: brute_force.roc_area(pairs) for name, pairs in samples.items()}
    exact = dict(
        collect_sorted_rows(area_under_roc(shapes, "x", ["shape"]), "shape", "roc_area")
    )
    estimated = dict(
        collect_sorted_rows(
            estimate_area_under_roc(shapes, "x", ["shape"]), "shape", "roc_area"
        )
    )
    assert exact == pytest.approx(expected, abs=1e-12)
    assert estimated == pytest.approx(expected, abs=0.005)


def test_histogram_size_is_bounded_for_large_clustered_input(spark, monkeypatch):
    monkeypatch.setattr(histogram, "CELL_BUDGET", 1000)
    clustered_expr = "if(id % 3 = 0, 1D, 1 + id * 1e-12D)"
    values_df = project(spark.range(600_000), value=clustered_expr, is_fraud="false")
    histogram_df = histogram.build_adaptive_histogram(
        values_df, [], buckets.has_unresolved_cut(10)
    )
    summary = aggregate(
        histogram_df,
        [],
        cells="count(*)",
        n="sum(n)",
        unresolved=f"count_if(low < high AND {buckets.has_unresolved_cut(10)})",
    ).first()
    assert (summary.n, summary.unresolved) == (600_000, 0)
    assert summary.cells < 3000


def test_exact_grid_is_used_only_for_small_groups():
    assert histogram.choose_grid([1000] * 6) == histogram.EXACT_GRID
    assert histogram.choose_grid([histogram.CELL_BUDGET + 1]) < histogram.EXACT_GRID
    assert (
        histogram.choose_grid([10**9] * 2000) < histogram.choose_grid([10**9] * 6) <= 16
    )
