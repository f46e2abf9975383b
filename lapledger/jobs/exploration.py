"""Build the exploratory chart tables from the processed layer."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.statistics import pair_sums, pearson_from_sums
from lapledger.plans import exploration
from lapledger.plans.results import (
    join_team_points_to_pit_averages,
    with_points_per_race,
)
from lapledger.runtime.scratch import materialize_compressed, scratch_scope
from lapledger.runtime.session import bounded_tasks
from lapledger.runtime.threads import call_concurrently
from lapledger.sources.layers import Layer, publish_report
from lapledger.sources.raw import read_raw_csv
from lapledger.sources.schemas import CLEAN_SCHEMAS, PROCESSED_SCHEMAS


@scratch_scope()
def build_exploration_report(
    spark: SparkSession,
    processed_folder: str,
    clean_folder: str,
    raw_folder: str,
    report_folder: str,
) -> DataFrame:
    """Write the tables for five charts and two drill-downs to ``report_folder``; return summary metrics per era."""
    processed_layer = Layer(spark, processed_folder, PROCESSED_SCHEMAS)
    processed = processed_layer.load(allow_empty=True)
    clean = Layer(spark, clean_folder, CLEAN_SCHEMAS).load(
        "races", "constructors", allow_empty=True
    )
    circuits = read_raw_csv(spark, raw_folder, "circuits")
    with bounded_tasks(spark, processed_folder):
        tables = _build_chart_tables(spark, processed, clean, circuits)
        chart_tables = publish_report(
            report_folder, tables, {"processed": processed_layer.version()}
        )
    return _build_era_summary(
        processed["results"].select("era").distinct(), chart_tables
    )


def _build_chart_tables(
    spark: SparkSession,
    processed: Mapping[str, DataFrame],
    clean: Mapping[str, DataFrame],
    circuits: DataFrame,
) -> dict[str, DataFrame]:
    results = materialize_compressed(
        processed["results"].drop("driver_id", "constructor_id", "points", "status_id")
    )
    gaps = processed["team_season"]
    pit_averages = processed["avg_pit_stop"]
    circuit_stats = exploration.aggregate_by_circuit_era(
        results, clean["races"], circuits
    )

    intermediates = call_concurrently(
        spark,
        {
            "changes": lambda: exploration.build_position_change_distribution(results),
            "gaps_by_era": lambda: exploration.build_gap_distribution("era", gaps),
            "gaps_by_year": lambda: exploration.build_gap_distribution("year", gaps),
            "circuits": lambda: exploration.rank_circuits(circuit_stats),
        },
    )
    return {
        "grid_finish_counts": exploration.count_grid_finish_pairs(results),
        "position_change_density": intermediates["changes"].density(),
        "position_change_summary": exploration.summarize_position_changes(
            intermediates["changes"]
        ),
        "teammate_gap_box": exploration.compute_gap_box_stats(
            intermediates["gaps_by_era"]
        ),
        "teammate_gap_outliers": exploration.find_gap_outliers(
            intermediates["gaps_by_era"], gaps, clean["constructors"]
        ),
        "teammate_gap_by_year": exploration.summarize_gaps(
            intermediates["gaps_by_year"]
        ),
        "pit_time_trend": exploration.compute_pit_time_trend(pit_averages),
        "team_points_vs_pit": with_points_per_race(
            join_team_points_to_pit_averages(gaps, pit_averages, how="left"), results
        ),
        "non_finish_rate_by_era": exploration.compute_non_finish_rates(results),
        "circuit_correlation_ranking": intermediates["circuits"],
    }


def _build_era_summary(
    eras: DataFrame, chart_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per era, derived from the stored chart tables to stay consistent with them."""
    r = pearson_from_sums(
        pair_sums(F.col("grid"), F.col("position"), F.col("finishers"))
    )
    weighted_pit_mean = F.sum(F.col("teams") * F.col("mean_pit_seconds")) / F.sum(
        "teams"
    )
    aggregations_by_table = {
        "grid_finish_counts": [
            F.sum("finishers").alias("finishers"),
            r.alias("grid_finish_r"),
        ],
        "position_change_summary": [
            F.max("median_change").alias("median_position_change")
        ],
        "teammate_gap_box": [F.max("median_gap").alias("median_teammate_gap")],
        "pit_time_trend": [weighted_pit_mean.alias("mean_pit_seconds")],
        "non_finish_rate_by_era": [F.max("dnf_rate_pct").alias("dnf_rate_pct")],
    }
    for table_name, aggregations in aggregations_by_table.items():
        era_metrics = chart_tables[table_name].groupBy("era").agg(*aggregations)
        eras = eras.join(F.broadcast(era_metrics), "era", "left")
    return eras.fillna({"finishers": 0})
