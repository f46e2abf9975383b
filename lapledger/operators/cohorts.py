"""Hypothesis tests for differences in a measure between specified cohorts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.functions.distributions import (
    chi_square_p_value,
    student_t_two_sided_p_value,
)
from lapledger.functions.numeric import sum_columns, is_number
from lapledger.functions.statistics import (
    bonferroni,
    mann_whitney_p_value,
    welch_t_statistic,
)
from lapledger.operators.distribution import FrequencyStats, with_cumulative_counts


class CohortComparison:
    """Compares ``value_col`` across the cohorts in ``labels``, ignoring all other rows.

    The input is scanned once to build a frequency table with one row per distinct value and one
    count column per cohort. Cumulative counts give both the pooled ranks and the ranks within each
    pair of cohorts, so every test reduces to sums over that table.
    """

    def __init__(
        self, df: DataFrame, cohort_col: str, value_col: str, labels: Sequence[str]
    ):
        count_cols = {label: f"cohort_{index}" for index, label in enumerate(labels)}
        is_valid = is_number(F.col(value_col))
        counts = (
            df.groupBy(F.col(value_col).alias("value"))
            .agg(
                *(
                    F.count_if(is_valid & (F.col(cohort_col) == label)).alias(name)
                    for label, name in count_cols.items()
                )
            )
            .filter(sum_columns(map(F.col, count_cols.values())) > 0)
        )
        self._counts = with_cumulative_counts(counts, list(count_cols.values()))
        self._tallies = {
            label: FrequencyStats(name) for label, name in count_cols.items()
        }

    def omnibus(self) -> DataFrame:
        """Run the Kruskal-Wallis test and return one row with ``n``, ``df``, ``h_stat`` and ``p_value``.

        The last three are null if fewer than two cohorts are present or all values are equal.
        """
        stats_df = self._counts.agg(*self._kruskal_wallis())
        return stats_df.withColumn(
            "p_value", chi_square_p_value(F.col("h_stat"), F.col("df"))
        )

    def pairs(self) -> DataFrame:
        """Run Welch's t-test and the Mann-Whitney U test on each pair of non-empty cohorts, in ``labels`` order.

        Each p-value is reported both raw and Bonferroni-corrected for the number of pairs in ``labels``.
        The omnibus result is included as ``h_stat`` and ``omnibus_p``.
        """
        cohort_pairs = list(combinations(enumerate(self._tallies.values()), 2))
        cohorts = F.array(
            *(_summarize_cohort(label, stats) for label, stats in self._tallies.items())
        )
        contrasts = F.array(
            *(_mann_whitney_u(i, a, j, b) for (i, a), (j, b) in cohort_pairs)
        )
        stats_df = self._counts.agg(
            *self._kruskal_wallis(),
            cohorts.alias("cohorts"),
            contrasts.alias("contrasts"),
        )

        a, b = F.col("a"), F.col("b")
        pairs_df = (
            stats_df.select("df", "h_stat", "cohorts", F.inline("contrasts"))
            .withColumns(
                {
                    "a": F.get("cohorts", F.col("index_a")),
                    "b": F.get("cohorts", F.col("index_b")),
                }
            )
            .filter((a["n"] > 0) & (b["n"] > 0))
        )
        results_df = pairs_df.select("*", *welch_t_statistic(a, b)).withColumns(
            {
                "welch_p": student_t_two_sided_p_value(
                    F.col("t_stat"), F.col("welch_df")
                ),
                "u_p": mann_whitney_p_value(
                    F.col("u_stat"), a["n"], b["n"], F.col("tie_term")
                ),
                "omnibus_p": chi_square_p_value(F.col("h_stat"), F.col("df")),
            }
        )
        return results_df.select(
            *(
                F.col(side)[field].alias(f"{field}_{side}")
                for field in ("cohort", "n", "median")
                for side in "ab"
            ),
            (a["mean"] - b["mean"]).alias("mean_diff"),
            "t_stat",
            "welch_df",
            "welch_p",
            bonferroni(F.col("welch_p"), len(cohort_pairs)).alias("welch_p_corrected"),
            "u_stat",
            "u_p",
            bonferroni(F.col("u_p"), len(cohort_pairs)).alias("u_p_corrected"),
            "h_stat",
            "omnibus_p",
        )

    def _kruskal_wallis(self) -> list[Column]:
        """Build aggregates that compute H from the ratio of between-cohort to total rank variance.

        This form includes the tie correction and avoids the catastrophic cancellation of the textbook formula.
        """
        cohort_stats = self._tallies.values()
        pooled_count = sum_columns(stats.rows for stats in cohort_stats)
        centred_rank = sum_columns(
            stats.before + (stats.rows - stats.total) / 2 for stats in cohort_stats
        )
        ss_between = sum_columns(
            F.pow(F.sum(stats.rows * centred_rank), 2)
            / F.greatest(stats.size(), F.lit(1))
            for stats in cohort_stats
        )
        ss_total = F.sum(pooled_count * F.pow(centred_rank, 2))
        n = F.zeroifnull(F.sum(pooled_count))
        dof = sum_columns((stats.size() > 0).cast("long") for stats in cohort_stats) - 1
        is_defined = (dof > 0) & (F.count("*") > 1)
        return [
            n.alias("n"),
            F.when(is_defined, dof).alias("df"),
            F.when(is_defined, (n - 1) * F.try_divide(ss_between, ss_total)).alias(
                "h_stat"
            ),
        ]


def _summarize_cohort(label: str, stats: FrequencyStats) -> Column:
    return F.struct(
        F.lit(label).alias("cohort"),
        stats.size().alias("n"),
        stats.mean().alias("mean"),
        stats.variance().alias("variance"),
        stats.quantile(0.5).alias("median"),
    )


def _mann_whitney_u(
    index_a: int, a: FrequencyStats, index_b: int, b: FrequencyStats
) -> Column:
    """Compute U for cohort ``a`` and the tie correction term, which is null if all values in the pair are equal."""
    tie_count = (a.rows + b.rows).cast("double")
    return F.struct(
        F.lit(index_a).alias("index_a"),
        F.lit(index_b).alias("index_b"),
        F.sum(a.rows * (b.before + b.rows / 2)).alias("u_stat"),
        F.when(
            F.count_if(tie_count > 0) > 1, F.sum(F.pow(tie_count, 3) - tie_count)
        ).alias("tie_term"),
    )
