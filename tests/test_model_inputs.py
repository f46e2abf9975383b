"""Test that model inputs are joined to races without an extra shuffle."""

from lapledger.plans.archive import RawDataset
from tests import made_up
from tests.support import assert_rows, collect_job_metrics

FACT_ROW_COUNT = 1000


def test_model_inputs_match_enriched_results_and_pit_averages(spark, odd_folder):
    dataset = RawDataset(spark, odd_folder)
    for actual_df, expected_df in zip(
        dataset.model_inputs, (dataset.results, dataset.pit_averages)
    ):
        assert actual_df.dtypes == expected_df.dtypes
        assert_rows(actual_df, expected_df.collect(), 0)


def test_finishers_are_shuffled_only_for_pit_average_join(
    spark, many_partitions, tmp_path
):
    data_dir = made_up.write_tables(
        tmp_path,
        races=[made_up.make_race(1, 2021)],
        race_results=[made_up.result(1, 1, 1) for _ in range(FACT_ROW_COUNT)],
        pit_stops=[made_up.make_pit_stop(1, 1, 1, 20_000)],
    )
    rows = []
    assert (
        collect_job_metrics(
            spark, lambda: rows.extend(RawDataset(spark, data_dir).frame.collect())
        ).shuffled_rows
        < 1.5 * FACT_ROW_COUNT
    )
    assert len(rows) == FACT_ROW_COUNT
