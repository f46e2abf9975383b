import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lapledger.jobs.strategy import build_strategy_table
from lapledger.operators.checks import DataQualityError
from lapledger.operators.regression import fit_fixed_effects
from lapledger.queries import strategy, strategy_sql
from lapledger.queries.shared_sql import ERA_SQL
from tests import made_up
from tests.support import (
    assert_matches_sql,
    assert_rows,
    run_sql,
    get_sample_dir,
    table,
)

FEATURE_COLUMNS = ["grid", "stops", "first_stop_offset", "excess_seconds"]


def fit_least_squares(pdf, intercepts):
    design = np.column_stack([pdf[FEATURE_COLUMNS], intercepts]).astype(float)
    coefficients, [rss], *_ = np.linalg.lstsq(design, pdf.position.to_numpy(float))
    variances = (
        rss / (len(pdf) - design.shape[1]) * np.diag(np.linalg.inv(design.T @ design))
    )
    return coefficients[:4].tolist(), np.sqrt(variances[:4]).tolist()


def test_strategy_effects_match_ols_with_team_season_dummies(spark):
    data_dir = get_sample_dir("sf0.001")
    pitted_finishers_sql = f"""SELECT *, {ERA_SQL} AS era, len(stop_laps) AS stops, excess_ms / 1000 AS excess_seconds
        FROM ({strategy_sql.PIT_STRATEGY_JOB}) WHERE position IS NOT NULL AND grid <> 0 AND stops > 0"""
    expected = []
    for era, era_pdf in run_sql(data_dir, pitted_finishers_sql).df().groupby("era"):
        team_dummies = pd.get_dummies(
            era_pdf.groupby(["constructor_id", "year"]).ngroup()
        )
        estimates = zip(
            FEATURE_COLUMNS,
            *fit_least_squares(era_pdf, team_dummies),
            fit_least_squares(era_pdf, np.ones(len(era_pdf)))[0],
        )
        expected += [
            (era, feature, len(era_pdf), team_dummies.shape[1], *stats)
            for feature, *stats in estimates
        ]
    assert_rows(strategy.race_lever_effects(spark, data_dir), expected, 1e-7)


def test_fixed_effects_return_nulls_for_singular_fit_or_zero_degrees_of_freedom(spark):
    rows = [
        ("flat", 1, 1, 2),
        ("flat", 1, 1, 4),
        ("flat", 2, 3, 7),
        ("tight", 1, 0, 0),
        ("tight", 1, 2, 1),
    ]
    df = table(spark, "era string, team long, x long, y long", *rows)
    coefficients_df = fit_fixed_effects(
        df, F.col("y"), {"x": F.col("x")}, "era", ["team"]
    )
    assert_rows(
        coefficients_df,
        [("flat", "x", 3, 2, None, None, 2.0), ("tight", "x", 2, 1, 0.5, None, 0.5)],
    )
    assert (
        fit_fixed_effects(
            df.limit(0), F.col("y"), {"x": F.col("x")}, "era", ["team"]
        ).collect()
        == []
    )


@pytest.mark.usefixtures("many_partitions")
def test_places_gained_decomposition_handles_large_race_with_tied_and_out_of_range_positions(
    spark, tmp_path
):
    rng = random.Random(1)
    grid_positions = [-9, -1, 0, 0, 1, 2, 3, 7, 8, 2**40]
    finish_positions = ["R", "1", "2", "3", "9", "-4"]
    outcomes = [
        {"grid": rng.choice(grid_positions), "position": rng.choice(finish_positions)}
        for _ in range(300)
    ]
    results = [
        made_up.result(1, i % 250, 1, **outcome) for i, outcome in enumerate(outcomes)
    ]
    data_dir = made_up.write_tables(
        tmp_path, races=[made_up.make_race(1, 2021)], race_results=results
    )
    assert_matches_sql(
        strategy.places_gained_split(spark, data_dir),
        data_dir,
        strategy_sql.PLACES_GAINED_SPLIT,
    )


def test_strict_strategy_job_fails_on_orphan_pit_stops(spark, odd_folder, tmp_path):
    with pytest.raises(DataQualityError, match="stop_has_an_entry"):
        build_strategy_table(spark, odd_folder, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())
