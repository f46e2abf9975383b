"""Run the study's hypothesis tests on the processed layer."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger import study
from lapledger.operators.reshape import union_all
from lapledger.plans import exploration, hypotheses
from lapledger.plans.results import (
    join_team_points_to_pit_averages,
    compute_team_season_rates,
    with_points_per_race,
)
from lapledger.runtime.scratch import materialize_compressed, scratch_scope
from lapledger.runtime.session import bounded_tasks
from lapledger.runtime.threads import call_concurrently
from lapledger.sources.layers import Layer, publish_report
from lapledger.sources.schemas import PROCESSED_SCHEMAS


@scratch_scope()
def build_hypothesis_report(
    spark: SparkSession, processed_folder: str, report_folder: str
) -> DataFrame:
    """Run the four hypothesis tests and three confounder checks; return one summary row per test and scope.

    Detailed results are written to ``report_folder``: confidence intervals, rank correlations, pairwise era
    comparisons with adjusted p-values, and the bootstrap interval for the single-season era's median gap.
    """
    processed_layer = Layer(spark, processed_folder, PROCESSED_SCHEMAS)
    processed = processed_layer.load(allow_empty=True)
    with bounded_tasks(spark, processed_folder):
        return _summarize_findings(
            publish_report(
                report_folder,
                _build_test_tables(spark, processed),
                {"processed": processed_layer.version()},
            )
        )


def _build_test_tables(
    spark: SparkSession, processed: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    results = materialize_compressed(processed["results"])
    gaps = processed["team_season"]
    team_stats = join_team_points_to_pit_averages(gaps, processed["avg_pit_stop"])

    test_outputs = call_concurrently(
        spark,
        {
            "changes": lambda: hypotheses.compare_position_changes(results),
            "gaps": lambda: hypotheses.compare_gaps(gaps),
            "grid_finish_correlation_test": lambda: hypotheses.run_grid_finish_test(
                results
            ),
            "pit_points_correlation_test": lambda: hypotheses.run_pit_points_test(
                team_stats
            ),
            "teammate_gap_bootstrap": lambda: hypotheses.bootstrap_median_gap_interval(
                gaps
            ),
            "one_season_gap_list": lambda: exploration.list_season_gaps(gaps),
            "low_attrition_retest": lambda: hypotheses.run_low_attrition_test(results),
            "gap_per_race_retest": lambda: hypotheses.compare_gaps(
                compute_team_season_rates(results), "rate_gap"
            ).omnibus(),
            "pit_points_per_race_retest": lambda: hypotheses.run_pit_points_per_race_test(
                with_points_per_race(team_stats, results)
            ),
        },
    )
    change_comparison = test_outputs.pop("changes")
    gap_comparison = test_outputs.pop("gaps")
    return {
        **test_outputs,
        "position_change_omnibus": change_comparison.omnibus(),
        "position_change_era_pairs": hypotheses.compare_position_changes_pairwise(
            change_comparison
        ),
        "teammate_gap_omnibus": gap_comparison.omnibus(),
        "teammate_gap_era_comparison": hypotheses.compare_gaps_pairwise(gap_comparison),
    }


def _summarize_findings(report_tables: Mapping[str, DataFrame]) -> DataFrame:
    def summarize_test(
        test_name: str,
        statistic_col: str,
        table: str | None = None,
        **overrides: Column,
    ) -> DataFrame:
        """Select a test's summary columns, with ``overrides`` replacing the default column expressions."""
        defaults = {
            "scope": F.lit("all"),
            "n": F.col("n"),
            "statistic": F.col(statistic_col),
            "p_value": F.col("p_value"),
        }
        summary_cols = (
            column.alias(name) for name, column in {**defaults, **overrides}.items()
        )
        return report_tables[table or test_name].select(
            F.lit(test_name).alias("test_name"), *summary_cols
        )

    summaries = [
        summarize_test(
            "grid_finish_correlation_test",
            "pearson_r",
            scope=F.col("era"),
            p_value=F.col("pearson_p"),
        ),
        summarize_test("position_change_omnibus", "h_stat"),
        summarize_test(
            "teammate_gap_era_comparison", "h_stat", table="teammate_gap_omnibus"
        ),
        summarize_test(
            "pit_points_correlation_test", "pearson_r", p_value=F.col("pearson_p")
        ),
        summarize_test(
            "low_attrition_retest",
            "t_stat",
            scope=F.col("scope"),
            n=F.col("n_early") + F.col("n_recent"),
        ),
        summarize_test("gap_per_race_retest", "h_stat"),
        summarize_test("pit_points_per_race_retest", "pearson_r"),
    ]
    return union_all(summaries).withColumn(
        "significant", F.col("p_value") < study.SIGNIFICANCE_LEVEL
    )
