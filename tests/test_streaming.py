"""Test streaming jobs with two out-of-order batches and one crash between the sink write and the checkpoint commit."""

import random
from pathlib import Path

import pytest

from lapledger import cli
from lapledger.jobs.deliveries import open_teammate_gap_table
from lapledger.plans.archive import RawDataset
from lapledger.queries import features_sql
from lapledger.queries.shared_sql import STUDY_CTES
from lapledger.queries.upkeep_sql import DELIVERY_CTES
from lapledger.streaming import deliveries, pit_stops, results, runner
from lapledger.streaming.runner import RunningJob, StreamTarget, read_feed
from tests import brute_force, made_up
from tests.support import assert_matches_sql, assert_rows, run_sql


@pytest.fixture
def archive(spark, odd_folder):
    return RawDataset(spark, odd_folder)


@pytest.fixture
def replay(spark, odd_folder, tmp_path, monkeypatch):
    target = StreamTarget(
        str(tmp_path / "job"), settings={"spark.sql.shuffle.partitions": "2"}
    )
    original_start = runner.start

    def start_with_failure(stream, target, handle, *args):
        def process_batch_then_fail(batch_df, batch_id):
            handle(batch_df, batch_id)
            raise RuntimeError("power cut")

        return original_start(stream, target, process_batch_then_fail, *args)

    def stage_batch(table_name: str, batch_id: int):
        rows = made_up.read_rows(odd_folder, table_name)
        random.Random(table_name).shuffle(rows)
        Path(tmp_path, table_name).mkdir(exist_ok=True)
        made_up.write_parquet(
            tmp_path / table_name / f"{batch_id}.parquet", table_name, rows[batch_id::2]
        )
        return read_feed(spark, str(tmp_path / table_name), table_name)

    def run_with_restart(job, table_names, *static_dfs) -> RunningJob:
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(runner, "start", start_with_failure)
            job(
                *(stage_batch(name, 0) for name in table_names), *static_dfs, target
            ).wait()
        resumed_job = job(
            *(stage_batch(name, 1) for name in table_names), *static_dfs, target
        )
        resumed_job.wait()
        assert [progress.batchId for progress in resumed_job.query.recentProgress] == [
            0,
            1,
        ]
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        return resumed_job

    return run_with_restart


def test_enrichment_appends_exactly_once_and_quarantines_unmatched_results(
    replay, archive, odd_folder
):
    job = replay(results.enrich_results, ["race_results"], archive.raw("races"))
    assert_matches_sql(
        job.table.read(),
        odd_folder,
        f"{STUDY_CTES} SELECT * EXCLUDE (circuit_id) FROM results",
    )
    assert_rows(
        job.quarantine.read().select("race_id", "reason"), [(999, "unknown_race")]
    )


def test_driver_seasons_match_batch_query(replay, archive, odd_folder):
    job = replay(results.track_driver_seasons, ["race_results"], archive.raw("races"))
    assert_matches_sql(job.table.read(), odd_folder, features_sql.DRIVER_SEASON_RATES)


def test_teammate_gaps_match_batch_query(replay, archive, odd_folder):
    job = replay(results.track_teammate_gaps, ["race_results"], archive.raw("races"))
    assert_matches_sql(job.table.read(), odd_folder, features_sql.TEAMMATE_GAP)


def test_correlations_match_brute_force(replay, archive, odd_folder):
    job = replay(
        results.track_grid_finish_correlation, ["race_results"], archive.raw("races")
    )
    seasons_sql = f"{STUDY_CTES} SELECT year, avg(position_change), list(grid), list(position) FROM finishers GROUP BY year"
    expected = []
    for year, mean, grid, positions in run_sql(odd_folder, seasons_sql).fetchall():
        n, r, _, ci_low, ci_high, *_ = brute_force.correlation_with_significance(
            grid, positions
        )
        expected.append((year, n, mean, r, ci_low, ci_high))
    assert_rows(job.table.read(), expected)


def test_pit_averages_count_each_stop_exactly_once(replay, archive, odd_folder):
    job = replay(
        pit_stops.track_team_averages,
        ["pit_stops"],
        archive.raw("race_results"),
        archive.raw("races"),
    )
    assert_matches_sql(
        job.table.read().drop("service_stops", "service_ms"),
        odd_folder,
        features_sql.TEAM_PIT_AVERAGE,
    )
    reason_counts_sql = """SELECT 'no_team', count(*) FROM pit_stops ANTI JOIN race_results USING (race_id, driver_id) UNION ALL
        SELECT 'untimed', count(*) FROM pit_stops s SEMI JOIN race_results USING (race_id, driver_id)
        WHERE s.milliseconds IS NULL"""
    assert_rows(
        job.quarantine.read().groupBy("reason").count(),
        run_sql(odd_folder, reason_counts_sql).fetchall(),
    )


def test_stops_join_to_results_regardless_of_arrival_order(replay, odd_folder):
    job = replay(pit_stops.match_stops_to_results, ["pit_stops", "race_results"])
    expected_sql = """SELECT DISTINCT result_id, stop, race_id, driver_id, constructor_id, lap, s.milliseconds / 1000
        FROM pit_stops s JOIN race_results USING (race_id, driver_id)"""
    assert_rows(job.table.read(), run_sql(odd_folder, expected_sql).fetchall())


def test_stop_join_deduplicates_stops_without_spark_state_store(spark, tmp_path):
    stops = [
        made_up.make_pit_stop(1, 1, stop_number, 20_000) for stop_number in (1, 2, 2)
    ]
    for batch_id in range(2):
        for name, rows in {
            "pit_stops": stops,
            "race_results": [made_up.result(1, 1, 1)],
        }.items():
            (tmp_path / name).mkdir(exist_ok=True)
            made_up.write_parquet(tmp_path / name / f"{batch_id}.parquet", name, rows)
    streams = (
        read_feed(spark, str(tmp_path / name), name, 1)
        for name in ("pit_stops", "race_results")
    )
    assert (
        pit_stops.match_stops_to_results(*streams, StreamTarget(str(tmp_path / "job")))
        .wait()
        .count()
        == 4
    )
    assert not (tmp_path / "job" / "checkpoint" / "state").exists()
    assert (
        spark.read.parquet(str(tmp_path / "job" / "seen" / "rows-*"))
        .filter("is_stop")
        .count()
        == 2
    )


def test_hot_key_results_are_distributed_across_state_partitions(spark, tmp_path):
    rows_by_table = {
        "pit_stops": [made_up.make_pit_stop(1, 1, 1, 20_000)],
        "race_results": [made_up.result(1, 1, 1) for _ in range(200)],
    }
    for name in rows_by_table:
        (tmp_path / name).mkdir()
        made_up.write_parquet(tmp_path / name / "0.parquet", name, rows_by_table[name])
    streams = (read_feed(spark, str(tmp_path / name), name) for name in rows_by_table)
    matched_df = pit_stops.match_stops_to_results(
        *streams, StreamTarget(str(tmp_path / "job"))
    ).wait()
    assert (
        matched_df.count() == 200
        and matched_df.select("_metadata.file_name").distinct().count() > 2
    )


def test_stoppage_monitor_deduplicates_stops(replay, odd_folder):
    job = replay(pit_stops.monitor_stoppages, ["pit_stops"])
    stop_count_sql = "count(DISTINCT (driver_id, stop))"
    expected_sql = f"""SELECT race_id, count(*), {stop_count_sql}, {stop_count_sql} FILTER (milliseconds IS NULL),
        {stop_count_sql} FILTER (milliseconds >= 60000), count(DISTINCT driver_id) FILTER (milliseconds >= 60000),
        max(milliseconds) / 1000 FROM pit_stops GROUP BY race_id"""
    assert_rows(job.table.read(), run_sql(odd_folder, expected_sql).fetchall())


def test_teammate_gap_includes_earlier_points_when_driver_enters_top_pair(
    spark, tmp_path
):
    data_dir = made_up.write_tables(
        tmp_path / "data",
        races=[made_up.make_race(race_id, 2021) for race_id in range(1, 5)],
    )
    (tmp_path / "feeds" / "race_results").mkdir(parents=True)
    batches = [
        [(1, 1, 10), (2, 1, 10), (1, 2, 1), (2, 2, 1), (1, 3, 50)],
        [(3, 3, 0), (4, 3, 2), (1, 2, 3)],
    ]
    for batch_id, entries in enumerate(batches):
        rows = [
            made_up.result(race_id, driver_id, 1, points=points)
            for race_id, driver_id, points in entries
        ]
        made_up.write_parquet(
            tmp_path / "feeds" / "race_results" / f"{batch_id}.parquet",
            "race_results",
            rows,
        )
        assert (
            cli.main(
                [
                    "stream",
                    "teammate_gap",
                    str(tmp_path / "feeds"),
                    data_dir,
                    str(tmp_path / "job"),
                ]
            )
            == 0
        )
    assert_rows(
        open_teammate_gap_table(spark, str(tmp_path / "job" / "table")).read(),
        [(1, 2021, 52.0, 20.0, 32.0)],
    )


def test_upsert_keeps_latest_issued_record_regardless_of_arrival_order(
    replay, odd_folder
):
    job = replay(deliveries.upsert_result_files, ["result_files"])
    assert_matches_sql(
        job.table.read().drop("issued_at", "record_no"),
        odd_folder,
        f"{DELIVERY_CTES} FROM winners",
    )
    assert job.quarantine.read().count() == 6
