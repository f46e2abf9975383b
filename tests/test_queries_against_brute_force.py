"""Compare queries that have no SQL equivalent with in-memory reference implementations."""

import math
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from lapledger import study
from lapledger.queries import (
    attribution,
    audits,
    exploration_sql,
    features_sql,
    hypotheses,
    hypotheses_sql,
    pit_lane,
)
from lapledger.queries.shared_sql import ERA_SQL, STUDY_CTES
from tests import brute_force
from tests.support import assert_rows, run_sql, get_sample_dir


@pytest.fixture(scope="module")
def select(odd_folder):
    return lambda sql: run_sql(odd_folder, f"{STUDY_CTES} SELECT {sql}").fetchall()


def test_grid_finish_correlation(spark, odd_folder, select):
    eras = select("era, list(grid), list(position) FROM finishers GROUP BY era")
    expected = [
        (era, *brute_force.correlation_with_significance(grid, positions))
        for era, grid, positions in eras
    ]
    assert_rows(
        hypotheses.grid_finish_correlation_test(spark, odd_folder), expected, 1e-6
    )


def test_position_change_between_eras(spark, odd_folder, select):
    changes = dict(
        select("era, list(position_change) FROM finishers GROUP BY era ORDER BY era")
    )
    omnibus = brute_force.kruskal_wallis([*changes.values()])
    assert_rows(hypotheses.position_change_omnibus(spark, odd_folder), [omnibus])
    expected = []
    for (era_a, a), (era_b, b) in combinations(changes.items(), 2):
        (t, dof, p), (u, u_p) = brute_force.welch_t_test(
            a, b
        ), brute_force.mann_whitney(a, b)
        summary = (era_a, era_b, len(a), len(b), float(np.mean(a) - np.mean(b)))
        expected.append(
            (
                *summary,
                t,
                dof,
                p,
                min(1.0, 6 * p),
                u,
                u_p,
                min(1.0, 6 * u_p),
                6 * p < 0.05,
            )
        )
    assert_rows(hypotheses.position_change_era_pairs(spark, odd_folder), expected, 1e-6)


def test_teammate_gaps_between_eras(spark, odd_folder, select):
    gaps = dict(select("era, list(teammate_gap) FROM gaps GROUP BY era ORDER BY era"))
    omnibus = brute_force.kruskal_wallis([*gaps.values()])[2:]
    expected = []
    for (era_a, a), (era_b, b) in combinations(gaps.items(), 2):
        u, p = brute_force.mann_whitney(a, b)
        medians = float(np.median(a)), float(np.median(b))
        expected.append(
            (era_a, era_b, len(a), len(b), *medians, u, p, min(1.0, 6 * p), *omnibus)
        )
    assert_rows(
        hypotheses.teammate_gap_era_comparison(spark, odd_folder), expected, 1e-6
    )


def test_per_race_gaps_tie_when_equal_as_fractions(spark):
    data_dir = get_sample_dir("sf0.01")
    lead_drivers_sql = f"""SELECT {ERA_SQL}, list(season_points), list(races_entered)
        FROM ({features_sql.TEAM_LEAD_DRIVERS}) GROUP BY constructor_id, year"""
    gaps = {era: [] for era in study.ERAS.labels}
    for era, points, race_counts in run_sql(data_dir, lead_drivers_sql).fetchall():
        rates = [
            Fraction(total) / race_count
            for total, race_count in zip(points, race_counts)
        ]
        gaps[era].append(max(rates) - min(rates))
    assert_rows(
        hypotheses.gap_per_race_retest(spark, data_dir),
        [brute_force.kruskal_wallis([*gaps.values()])],
    )


def test_pit_time_points_correlation(spark, odd_folder, select):
    [(pit_durations, points, points_per_race)] = select(
        f"""list(avg_pit_stop_duration), list(constructor_points), list(points_per_race)
        FROM ({exploration_sql.TEAM_POINTS_VS_PIT}) WHERE avg_pit_stop_duration IS NOT NULL"""
    )
    expected_total = brute_force.correlation_with_significance(pit_durations, points)
    assert_rows(
        hypotheses.pit_points_correlation_test(spark, odd_folder),
        [expected_total],
        1e-6,
    )
    expected_per_race = (
        len(pit_durations),
        *brute_force.pearson_test(pit_durations, points_per_race),
        expected_total[1],
    )
    assert_rows(
        hypotheses.pit_points_per_race_retest(spark, odd_folder),
        [expected_per_race],
        1e-6,
    )


def test_low_attrition_retest(spark, odd_folder, select):
    expected = []
    for scope, condition in {"all": "true", "low_attrition": "low_attrition"}.items():
        [(early, recent)] = select(
            f"""list(position_change) FILTER (year <= 2020), list(position_change) FILTER (year > 2020)
            FROM finishers JOIN ({hypotheses_sql.RACE_ATTRITION}) USING (race_id, year) WHERE {condition}"""
        )
        means = float(np.mean(early)), float(np.mean(recent))
        expected.append(
            (
                scope,
                len(early),
                len(recent),
                *means,
                *brute_force.welch_t_test(early, recent),
            )
        )
    assert_rows(hypotheses.low_attrition_retest(spark, odd_folder), expected, 1e-6)


def test_gap_bootstrap_matches_numpy_resampling_and_exports_gaps(spark, tmp_path):
    data_dir = get_sample_dir("sf0.01")
    [(gaps,)] = run_sql(
        data_dir, f"{STUDY_CTES} SELECT list(teammate_gap) FROM gaps WHERE year = 2021"
    ).fetchall()
    medians = np.median(
        np.random.default_rng(0).choice(gaps, (50_000, len(gaps))), axis=1
    )
    bounds = np.percentile(medians, [1.5, 3.5, 96.5, 98.5])
    [row] = hypotheses.teammate_gap_bootstrap(spark, data_dir, str(tmp_path)).collect()
    assert (row.n, row.median_gap) == (len(gaps), np.median(gaps))
    assert (
        bounds[0] <= row.ci_low <= bounds[1] and bounds[2] <= row.ci_high <= bounds[3]
    )
    exported_gaps = run_sql(
        data_dir,
        f"SELECT list(teammate_gap ORDER BY place) FROM '{tmp_path}/gap_list/*.csv'",
    ).fetchall()
    assert exported_gaps == [(sorted(gaps),)]


def test_mean_position_change_bootstrap(spark, odd_folder, select):
    select_list = (
        "era, count(*), avg(position_change), stddev(position_change) / sqrt(count(*))"
    )
    actual = {
        row.era: row
        for row in hypotheses.position_change_bootstrap(spark, odd_folder).collect()
    }
    assert len(actual) == 4
    for era, n, mean, std_error in select(f"{select_list} FROM finishers GROUP BY era"):
        assert actual[era][1:3] == (n, pytest.approx(mean))
        assert actual[era][3:] == pytest.approx(
            (mean - 1.96 * std_error, mean + 1.96 * std_error), abs=0.3 * std_error
        )


def test_driver_team_effects_match_ridge_regression(spark, odd_folder, select):
    finishers = select("driver_id, constructor_id, year, position FROM finishers")
    rows = [
        (("driver", driver_id, 0), ("team", team_id, year), position)
        for driver_id, team_id, year, position in finishers
    ]
    effects = brute_force.ridge_effect_estimates(rows, penalty=10)
    expected = [
        (*entity, sum(entity in row for row in rows), effect)
        for entity, effect in effects.items()
    ]
    assert_rows(attribution.driver_team_effects(spark, odd_folder), expected, 3e-4)


def test_duel_ratings_include_all_pairs_in_small_and_large_teams(
    spark, odd_folder, select
):
    rows = select(
        "(race_id, constructor_id), driver_id, position FROM results WHERE position IS NOT NULL"
    )
    assert_rows(
        attribution.teammate_duel_ratings(spark, odd_folder),
        brute_force.bradley_terry_ratings(rows, 5),
        3e-3,
    )


def test_approx_quantile_rank_error_is_within_one_percent(spark):
    data_dir = get_sample_dir("sf0.1")
    exact_sql = f"{STUDY_CTES} SELECT (circuit_id, era), list_sort(list(duration_seconds)) FROM service GROUP BY ALL"
    durations_by_group = dict(run_sql(data_dir, exact_sql).fetchall())
    actual = pit_lane.approx_pit_quantiles(spark, data_dir).collect()
    assert len(actual) == len(durations_by_group)
    for circuit_id, era, n, *estimates in actual:
        values = durations_by_group[circuit_id, era]
        assert n == len(values)
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.95), estimates):
            assert (
                values[math.floor((quantile - 0.01) * n)]
                <= estimate
                <= values[math.ceil((quantile + 0.01) * n) - 1]
            )


def test_approx_cardinalities_are_within_three_percent(spark):
    data_dir = get_sample_dir("sf0.1")
    exact_sql = f"""{STUDY_CTES}
        SELECT coalesce(year::VARCHAR, era, 'all'),
               [count(*), count(DISTINCT driver_id), count(DISTINCT constructor_id),
                count(DISTINCT (race_id, driver_id))]
        FROM results GROUP BY ROLLUP (era, year)"""
    counts_by_period = dict(run_sql(data_dir, exact_sql).fetchall())
    actual = audits.approx_season_cardinality(spark, data_dir).collect()
    assert len(actual) == 15 + 4 + 1
    for _, period, row_count, *estimates in actual:
        assert row_count == counts_by_period[period][0]
        assert estimates == pytest.approx(counts_by_period[period][1:], rel=0.03)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (hypotheses.position_change_omnibus, [(0, None, None, None)]),
        (hypotheses.pit_points_correlation_test, [(0, *[None] * 6)]),
        (hypotheses.pit_points_per_race_retest, [(0, None, None, None)]),
        (
            hypotheses.low_attrition_retest,
            [(scope, 0, 0, *[None] * 5) for scope in ("all", "low_attrition")],
        ),
        (hypotheses.teammate_gap_era_comparison, []),
        (hypotheses.teammate_gap_bootstrap, []),
        (hypotheses.position_change_bootstrap, []),
        (attribution.driver_team_effects, []),
        (attribution.teammate_duel_ratings, []),
    ],
)
def test_empty_input_returns_null_statistics_or_no_rows(
    spark, empty_folder, query, expected
):
    assert_rows(query(spark, empty_folder), expected)
