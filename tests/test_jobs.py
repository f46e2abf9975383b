import shutil
from contextlib import contextmanager
from pathlib import Path

import pytest

from lapledger import cli
from lapledger.jobs import audit, dashboard
from lapledger.queries import features_sql
from lapledger.runtime.scratch import new_scratch_path
from tests import made_up
from tests.support import assert_matches_sql, assert_rows, run_sql


@pytest.fixture(scope="module")
def raw(odd_folder, tmp_path_factory) -> str:
    return made_up.export_csv(odd_folder, tmp_path_factory.mktemp("raw"))


def get_file_mtimes(directory: str | Path) -> dict:
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


@contextmanager
def leaves_no_scratch(spark):
    scratch_dir = Path(new_scratch_path(spark, "probe").removeprefix("file:")).parent
    files_before = set(scratch_dir.rglob("part-*"))
    yield
    assert set(scratch_dir.rglob("part-*")) <= files_before


def read_csv_rows(odd_folder: str, path: Path) -> list[tuple]:
    return run_sql(
        odd_folder, f"FROM read_csv('{path}/*.csv', header = true, escape = '\"')"
    ).fetchall()


@pytest.mark.parametrize(
    ("year", "column"),
    [(2021, "driver_id"), (2021, "constructor_id"), (1999, "driver_id")],
)
def test_season_lookup_matches_sql(spark, odd_folder, year, column):
    expected_sql = f"FROM ({features_sql.SEASON_SPOT_CHECK_JOB}) WHERE year = {year} AND {column} = 1"
    assert bool(run_sql(odd_folder, expected_sql).fetchall()) == (year == 2021)
    assert_matches_sql(
        audit.look_up_season(spark, odd_folder, year, **{column: 1}),
        odd_folder,
        expected_sql,
    )


def test_republishing_season_overwrites_only_its_partition(spark, odd_folder, tmp_path):
    other_season_rows = (
        dashboard.publish_dashboard(spark, odd_folder, str(tmp_path / "out"))
        .filter("year <> 2021")
        .collect()
    )
    mtimes_before = get_file_mtimes(tmp_path / "out" / "results" / "year=2022")
    races = [made_up.make_race(1, 2021), made_up.make_race(2, 2022)]
    results = [made_up.result(race["race_id"], 1, 1) for race in races]
    corrected_dir = made_up.write_tables(
        tmp_path / "in", races=races, race_results=results
    )
    republished_df = dashboard.publish_dashboard(
        spark, corrected_dir, str(tmp_path / "out"), seasons=[2021]
    )
    assert republished_df.filter("year = 2021").count() == 1
    assert_rows(republished_df.filter("year <> 2021"), other_season_rows)
    assert get_file_mtimes(tmp_path / "out" / "results" / "year=2022") == mtimes_before

    no_results_dir = made_up.write_tables(tmp_path / "emptied", races=races)
    assert_rows(
        dashboard.publish_dashboard(
            spark, no_results_dir, str(tmp_path / "out"), seasons=[2021]
        ),
        other_season_rows,
    )


def test_cli_shows_or_saves_query_results(spark, odd_folder, tmp_path, capsys):
    assert cli.main(["query", "non_finish_rate_by_era", odd_folder]) == 0
    assert "2014-2020" in capsys.readouterr().out
    assert (
        cli.main(
            ["query", "teammate_gap", odd_folder, "--save", str(tmp_path / "gaps")]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "gaps")),
        odd_folder,
        features_sql.TEAMMATE_GAP,
    )
