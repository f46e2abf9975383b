import pytest

from lapledger.operators.cohorts import CohortComparison
from lapledger.operators.correlation import correlation_test, fit_regression_lines
from tests.support import assert_rows, table


def make_cohort_comparison(spark, **groups):
    df = table(
        spark,
        "g string, x double",
        *((name, x) for name, values in groups.items() for x in values)
    )
    return CohortComparison(df, "g", "x", list(groups))


def pairs(spark, **groups):
    return table(
        spark,
        "g string, x double, y double",
        *((g, *pair) for g in groups for pair in zip(*groups[g]))
    )


@pytest.mark.parametrize(
    ("groups", "expected"),
    [
        (
            {"a": [1, 3, 5, 7, 9], "b": [2, 4, 6, 8, 10], "absent": []},
            (10, 1, 0.2727273, 0.6015081),
        ),
        ({"a": [1, 1, 1], "b": [2, 2, 2], "c": [2, 2]}, (8, 2, 7.0, 0.0301974)),
        ({"a": [4, 4], "b": [4]}, (3, None, None, None)),
        ({"a": [1, 2], "b": [None]}, (2, None, None, None)),
    ],
)
def test_kruskal_wallis_reference_values(spark, groups, expected):
    assert_rows(make_cohort_comparison(spark, **groups).omnibus(), [expected], 1e-5)


def test_pairwise_comparison_reference_values_and_undefined_cases(spark):
    comparison = make_cohort_comparison(
        spark,
        a=[1, 2, 3, 4, 5],
        b=[2, 4, 6, 8, 10, 12],
        flat=[0.1] * 3,
        same=[0.1] * 7,
        lone=[3],
    )
    stats_by_pair = {
        (row.cohort_a, row.cohort_b): row for row in comparison.pairs().collect()
    }
    assert len(stats_by_pair) == 10
    ab_stats = stats_by_pair["a", "b"]
    assert (ab_stats.t_stat, ab_stats.welch_df, ab_stats.welch_p) == pytest.approx(
        (-2.3763541, 6.9722557, 0.0492843), rel=1e-5
    )
    assert ab_stats.welch_p_corrected == pytest.approx(10 * ab_stats.welch_p)
    all_equal = stats_by_pair["flat", "same"]
    assert (all_equal.t_stat, all_equal.welch_df, all_equal.u_stat, all_equal.u_p) == (
        None,
        None,
        10.5,
        None,
    )
    singleton = stats_by_pair["a", "lone"]
    assert (singleton.t_stat, singleton.welch_p_corrected, singleton.u_p) == (
        None,
        None,
        1.0,
    )
    assert stats_by_pair["a", "flat"].welch_df == pytest.approx(4)


@pytest.mark.usefixtures("many_partitions")
def test_mann_whitney_ranks_within_pair_and_corrects_for_ties(spark):
    pairwise_df = make_cohort_comparison(
        spark, a=[1, 2, 2, 3, 5], b=[2, 3, 4, 4, 6, 7], absent=[], other=[2, 2, 3.5, 9]
    ).pairs()
    assert_rows(
        pairwise_df.filter("cohort_b = 'b'").select("median_b", "u_stat", "u_p"),
        [(4.0, 6.5, 0.1386259)],
        1e-5,
    )


@pytest.mark.usefixtures("many_partitions")
def test_correlation_reference_values_and_undefined_cases(spark):
    df = pairs(
        spark,
        falling=(range(1, 8), [10, 9, 2.5, 6, 4, 3, 2]),
        tied=([1, 2, 3, 4, 5, None], [5, 6, 7, 8, 7, 1]),
        perfect=([0.1, 0.2, 0.3, 0.7], [0.3, 0.6, 0.9, 2.1]),
        three=([1, 2, 3], [3, 2, 1]),
        two=([1, 2], [1, 2]),
        constant=([0.1] * 4, [1, 2, 3, 4]),
    )
    actual = {
        row.g: tuple(row)[1:] for row in correlation_test(df, "x", "y", ["g"]).collect()
    }
    assert actual["falling"][:5] == pytest.approx(
        (7, -0.8285039, 0.0212803, -0.9739222, -0.2005892), rel=1e-5
    )
    assert actual["tied"][5:] == pytest.approx((0.8207827, 0.0885870), rel=1e-5)
    assert actual["perfect"] == (4, 1.0, 0.0, 1.0, 1.0, 1.0, 0.0)
    assert actual["three"] == (3, -1.0, 0.0, None, None, -1.0, 0.0)
    assert actual["two"][1:] == actual["constant"][1:] == (None,) * 6


def test_regression_lines_are_null_where_undefined(spark):
    df = pairs(
        spark,
        line=([1, 2, 3], [3, 5, 7]),
        level=([1, 2], [4, 4]),
        upright=([0.1] * 3, [1, 2, 3]),
    )
    expected = [
        ("line", 3, 2.0, 1.0, 1.0),
        ("level", 2, 0.0, 4.0, None),
        ("upright", 3, None, None, None),
    ]
    assert_rows(fit_regression_lines(df, "x", "y", ["g"]), expected)
