"""The study's hypothesis tests, with robustness checks that control for confounders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger import study
from lapledger.functions.distributions import student_t_two_sided_p_value
from lapledger.functions.numeric import round_float_noise
from lapledger.functions.statistics import correlation_p_value, welch_t_statistic
from lapledger.operators import bootstrap
from lapledger.operators.cohorts import CohortComparison
from lapledger.operators.correlation import correlation_test, pearson_with_min_pairs
from lapledger.operators.distribution import Distribution
from lapledger.operators.reshape import aggregate_to_rows
from lapledger.plans.results import era, is_finisher
from lapledger.runtime.scratch import materialize

_ERA_PAIR_RENAMES = {"cohort_a": "era_a", "cohort_b": "era_b"}


def run_grid_finish_test(results: DataFrame) -> DataFrame:
    """Test the correlation between grid and finishing position in each era."""
    return correlation_test(results.filter(is_finisher()), "grid", "position", ["era"])


def compare_position_changes(results: DataFrame) -> CohortComparison:
    """Compare position changes across eras."""
    return CohortComparison(results, "era", "position_change", study.ERAS.labels)


def compare_position_changes_pairwise(comparison: CohortComparison) -> DataFrame:
    """Compare position changes for each pair of eras, using the corrected Welch p-value to determine significance."""
    pairs = (
        comparison.pairs()
        .withColumnsRenamed(_ERA_PAIR_RENAMES)
        .drop("median_a", "median_b", "h_stat", "omnibus_p")
    )
    return pairs.withColumn(
        "different", F.col("welch_p_corrected") < study.SIGNIFICANCE_LEVEL
    )


def compare_gaps(
    team_seasons: DataFrame, gap_col: str = "teammate_gap"
) -> CohortComparison:
    """Compare a teammate gap metric across eras."""
    era_gaps = team_seasons.select(
        era(), round_float_noise(F.col(gap_col)).alias("gap")
    )
    return CohortComparison(era_gaps, "era", "gap", study.ERAS.labels)


def compare_gaps_pairwise(comparison: CohortComparison) -> DataFrame:
    """Compare teammate gaps for each pair of eras. Gaps are heavily skewed, so only rank tests are reported."""
    pairs = comparison.pairs().withColumnsRenamed(_ERA_PAIR_RENAMES)
    return pairs.drop("mean_diff", "t_stat", "welch_df", "welch_p", "welch_p_corrected")


def bootstrap_median_gap_interval(
    gaps: DataFrame,
    year: int = study.ONE_SEASON_ERA,
    resamples: int = study.BOOTSTRAP_RESAMPLES,
    seed: int = study.SEED,
) -> DataFrame:
    """Compute a bootstrap confidence interval for one season's median teammate gap."""
    season_gaps = gaps.filter(F.col("year") == year)
    interval = bootstrap.median_interval(
        season_gaps, "teammate_gap", resamples=resamples, seed=seed
    )
    return interval.withColumnRenamed("estimate", "median_gap")


def bootstrap_mean_change_intervals(
    results: DataFrame,
    resamples: int = study.BOOTSTRAP_RESAMPLES,
    seed: int = study.SEED,
) -> DataFrame:
    """Compute a bootstrap confidence interval for the mean position change in each era."""
    intervals = bootstrap.mean_interval(
        results, "position_change", ["era"], resamples=resamples, seed=seed
    )
    return intervals.withColumnRenamed("estimate", "mean_change")


def run_pit_points_test(team_seasons: DataFrame) -> DataFrame:
    """Test the correlation between a team's average pit time and its season points."""
    return correlation_test(team_seasons, "avg_pit_stop_duration", "constructor_points")


def run_pit_points_per_race_test(team_seasons: DataFrame) -> DataFrame:
    """Test the correlation of average pit time with points per race held, also reporting that with total points."""
    pit_time = F.col("avg_pit_stop_duration")
    correlations = team_seasons.agg(
        F.count("*").alias("n"),
        pearson_with_min_pairs(pit_time, F.col("points_per_race")).alias("pearson_r"),
        pearson_with_min_pairs(pit_time, F.col("constructor_points")).alias(
            "total_points_r"
        ),
    )
    p_value = correlation_p_value(F.col("pearson_r"), F.col("n"))
    return correlations.select(
        "n", "pearson_r", p_value.alias("p_value"), "total_points_r"
    )


def compute_race_attrition(results: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count cars per race that did not finish on the lead lap, and flag races at or below the median as ``low_attrition``.

    ``extra_aggs`` are additional aggregates computed per race.
    """
    not_on_lead_lap = ~F.col("status_id").eqNullSafe(study.LEAD_LAP_STATUS)
    race_stats = materialize(
        results.groupBy("race_id", "year").agg(
            F.count("*").alias("entries"),
            F.count_if(not_on_lead_lap).alias("flagged_entries"),
            *extra_aggs,
        )
    )
    stats_with_median = race_stats.withColumn(
        "median_flagged", Distribution(race_stats, "flagged_entries").median()
    )
    return stats_with_median.withColumn(
        "low_attrition", F.col("flagged_entries") <= F.col("median_flagged")
    )


def run_low_attrition_test(results: DataFrame) -> DataFrame:
    """Run Welch's t-test on early versus recent position changes, for all races and for low-attrition races.

    Finishers gain positions when cars ahead retire, so a difference caused by retirements shrinks in low-attrition
    races. Moments and attrition are aggregated together per race, in a single pass over the results.
    """
    change = F.col("position_change").cast("double")
    race_stats = compute_race_attrition(
        results,
        F.count(change).alias("n"),
        F.sum(change).alias("total"),
        F.sum(change * change).alias("squares"),
    )

    def compute_moments(in_scope: Column, period: str) -> Column:
        in_sample = in_scope & (study.STUDY_PERIODS.label(F.col("year")) == period)
        n, total, sum_squares = (
            F.sum(F.when(in_sample, F.col(name))) for name in ("n", "total", "squares")
        )
        mean = F.try_divide(total, n)
        variance = F.try_divide(sum_squares - total * mean, n - 1)
        return F.struct(
            F.zeroifnull(n).alias("n"), mean.alias("mean"), variance.alias("variance")
        )

    row_specs = (
        {
            "scope": F.lit(name),
            **{
                period: compute_moments(in_scope, period)
                for period in study.STUDY_PERIODS.labels
            },
        }
        for name, in_scope in {
            "all": F.lit(True),
            "low_attrition": F.col("low_attrition"),
        }.items()
    )
    welch_stats = aggregate_to_rows(race_stats, row_specs).select(
        "scope",
        *(
            F.col(period)[stat].alias(f"{stat}_{period}")
            for stat in ("n", "mean")
            for period in study.STUDY_PERIODS.labels
        ),
        *welch_t_statistic(*map(F.col, study.STUDY_PERIODS.labels)),
    )
    return welch_stats.withColumn(
        "p_value", student_t_two_sided_p_value(F.col("t_stat"), F.col("welch_df"))
    )
