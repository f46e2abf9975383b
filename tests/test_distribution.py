import math
from itertools import product

import numpy as np
import pytest

from lapledger.operators import bootstrap
from lapledger.operators.distribution import Distribution
from tests import brute_force
from tests.support import assert_rows, table

pytestmark = pytest.mark.usefixtures("many_partitions")


def create_groups_df(spark, **groups):
    return table(
        spark,
        "g string, x double",
        *((name, x) for name, values in groups.items() for x in values),
    )


def test_summary_and_ranks_match_numpy_with_data_skew(spark):
    values = [*np.random.default_rng(1).normal(1e6, 1, 200).tolist(), *[1e6] * 100]
    distribution = Distribution(
        create_groups_df(spark, big=[*values, None, math.nan], pair=[0, 1], lone=[0.1]),
        "x",
        ["g"],
    )
    expected_stats = [
        np.mean(values),
        np.std(values, ddof=1),
        *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
    ]
    assert_rows(
        distribution.summary(),
        [
            ("big", 300, *map(float, expected_stats)),
            ("pair", 2, 0.5, math.sqrt(0.5), 0.0, 0.25, 0.5, 0.75, 1.0),
            ("lone", 1, 0.1, None, 0.1, 0.1, 0.1, 0.1, 0.1),
        ],
    )
    assert_rows(
        distribution.mid_ranks().filter("g = 'big'").drop("g"),
        set(zip(values, brute_force.mid_ranks(values))),
    )


@pytest.mark.parametrize("by", [[], ["g"]])
def test_box_plot_whiskers_stay_within_tukey_fences(spark, by):
    df = create_groups_df(spark, a=[1, 2, 3, 4, 100])
    distribution = Distribution(df, "x", by)
    assert_rows(distribution.box().drop("g"), [(5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)])
    assert_rows(distribution.outliers(df), [("a", 100.0, 7.0)])


def test_box_plot_whiskers_are_clamped_to_quartiles(spark):
    box = (
        Distribution(create_groups_df(spark, a=[0, 0, 0, 100]), "x", ["g"])
        .box()
        .first()
    )
    assert (box.q3, box.whisker_high, box.outliers) == (25.0, 25.0, 1)


def test_density_matches_reference_kde_and_skips_constant_groups(spark):
    values = np.array([0, 0, 1, 4, 9])
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    xs = np.linspace(-2 * bandwidth, 9 + 2 * bandwidth, 100)
    densities = (
        np.exp(-0.5 * (np.subtract.outer(xs, values) / bandwidth) ** 2).mean(axis=1)
        / bandwidth
        / math.sqrt(2 * math.pi)
    )
    density_df = Distribution(
        create_groups_df(spark, a=values.tolist(), flat=[0.1] * 3), "x", ["g"]
    ).density()
    assert_rows(
        density_df,
        [
            ("a", i, float(xs[i]), float(densities[i]), float(bandwidth))
            for i in range(100)
        ],
    )


def test_median_interval_matches_exhaustive_bootstrap(spark):
    samples = {"odd": [1, 2, 4, 8, 16], "even": [0, 1, 1, 5, 20, 50], "lone": [3]}
    df = create_groups_df(spark, **samples)
    intervals = bootstrap.median_interval(
        df, "x", ["g"], resamples=10_000, seed=42, level=0.6
    ).collect()
    assert len(intervals) == 3
    for row in intervals:
        values = samples[row.g]
        medians = np.median(list(product(values, repeat=len(values))), axis=1)
        bounds = np.quantile(medians, [0.185, 0.215, 0.785, 0.815])
        assert (row.n, row.estimate) == (len(values), np.median(values))
        assert (
            bounds[0] <= row.ci_low <= bounds[1]
            and bounds[2] <= row.ci_high <= bounds[3]
        )
    assert_rows(
        bootstrap.median_interval(
            df.repartition(3), "x", ["g"], resamples=10_000, seed=42, level=0.6
        ),
        intervals,
    )


def test_median_interval_with_high_cardinality_input(spark):
    row = bootstrap.median_interval(
        spark.range(40_000), "id", resamples=4000, seed=1
    ).first()
    assert (row.ci_low, row.estimate, row.ci_high) == pytest.approx(
        (19_803.5, 19_999.5, 20_195.5), abs=15
    )


def test_mean_interval_matches_normal_approximation_including_across_shards(spark):
    samples = {
        "few": [0, 0, 1, 5] * 100,
        "many": np.random.default_rng(2).normal(size=2500).tolist(),
        "flat": [7, 7],
    }
    intervals = bootstrap.mean_interval(
        create_groups_df(spark, **samples), "x", ["g"], resamples=6000, seed=42
    ).collect()
    assert len(intervals) == 3
    for row in intervals:
        mean = np.mean(samples[row.g])
        std_error = np.std(samples[row.g], ddof=1) / math.sqrt(row.n)
        assert (row.n, row.estimate) == (len(samples[row.g]), pytest.approx(mean))
        assert (row.ci_low, row.ci_high) == pytest.approx(
            (mean - 1.96 * std_error, mean + 1.96 * std_error), abs=0.2 * std_error
        )
