"""Strength ratings from pairwise comparisons (Bradley and Terry 1952)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.operators import fixed_point
from lapledger.operators.distribution import Distribution, FrequencyStats
from lapledger.operators.joins import lookup
from lapledger.operators.resident import repeated_lookup
from lapledger.runtime.scratch import materialize

_BAND_WIDTH = 0.05
_MAX_PAIRWISE_CONTEST_SIZE = 6


def fit_bradley_terry(
    df: DataFrame,
    contest_cols: Sequence[str],
    member_col: str,
    rank_col: str,
    prior_wins: float,
    tolerance: float = 2e-3,
) -> DataFrame:
    """Fit a Bradley-Terry model; return ``duels``, ``wins`` and ``strength`` for each member with a comparison.

    Any two members of a contest whose best ranks differ form a pairwise comparison (a duel), won by
    the smaller rank. Strengths maximise the likelihood where a beats b with probability ``a / (a + b)``.
    Each member also gets ``prior_wins`` virtual wins and as many losses against strength 1, which makes
    the maximum unique. ``tolerance`` is the approximate relative error remaining in each strength.

    Small contests are aggregated once per pair of members, so the cost of an iteration does not depend on
    how often they met. Only large contests, which would produce too many pairs, are reprocessed each time.
    """
    valid_df = df.dropna(subset=[*contest_cols, member_col, rank_col])
    ranks = materialize(
        valid_df.groupBy(*contest_cols, F.col(member_col).alias("member")).agg(
            F.min(rank_col).alias("place")
        )
    )
    size_flags = ranks.groupBy(*contest_cols).agg(
        (F.count("*") > _MAX_PAIRWISE_CONTEST_SIZE).alias("is_crowded")
    )
    large_contests = materialize(size_flags.filter("is_crowded").select(*contest_cols))
    banded = (
        None
        if large_contests.isEmpty()
        else _BandedContests(
            materialize(lookup(ranks, large_contests, contest_cols)), contest_cols
        )
    )
    pairs = materialize(
        _count_pairwise_results(
            (
                lookup(ranks, large_contests, contest_cols, "left_anti")
                if banded
                else ranks
            ),
            contest_cols,
        )
    )
    results_df = (
        pairs.unionByName(banded.seats, allowMissingColumns=True) if banded else pairs
    )
    totals = materialize(
        results_df.groupBy("member").agg(
            *(F.sum(name).alias(name) for name in ("duels", "wins"))
        )
    )

    def compute_residuals(log_strengths: DataFrame) -> DataFrame:
        matchups = lookup(
            join_opponents(log_strengths.toDF("rival", "rival_value")),
            log_strengths,
            ["member"],
        )
        win_prob = _win_probability(F.col("value") - F.col("rival_value"))
        expected = F.col("duels") * win_prob
        residuals = matchups.select(
            "member",
            "value",
            (F.col("wins") - expected).alias("surplus"),
            (expected * (1 - win_prob)).alias("curvature"),
        )
        return (
            residuals.unionByName(banded.surpluses(log_strengths))
            if banded
            else residuals
        )

    def compute_newton_step(log_strengths: DataFrame) -> DataFrame:
        win_prob = _win_probability(F.max("value"))
        gradient = F.sum("surplus") + prior_wins * (1 - 2 * win_prob)
        curvature = F.sum("curvature") + 2 * prior_wins * win_prob * (1 - win_prob)
        damped_curvature = F.greatest(curvature, F.abs(gradient))
        return (
            compute_residuals(log_strengths)
            .groupBy("member")
            .agg(
                (gradient / damped_curvature).alias("move"),
                damped_curvature.alias("stiffness"),
                (
                    F.abs(gradient) / F.least(damped_curvature, F.lit(prior_wins / 2))
                ).alias("error"),
            )
        )

    with repeated_lookup(pairs, ["rival"]) as join_opponents:
        solution = fixed_point.solve(totals, "member", compute_newton_step, tolerance)
    return totals.join(solution, "member").select(
        F.col("member").alias(member_col),
        "duels",
        "wins",
        F.exp("value").alias("strength"),
    )


def _count_pairwise_results(ranks: DataFrame, contest_cols: Sequence[str]) -> DataFrame:
    """Count the ``duels`` and ``wins`` of each ``member`` against each ``rival``. All contests must be small."""
    participants = ranks.groupBy(*contest_cols).agg(
        F.collect_list(F.struct("member", "place")).alias("field")
    )
    pairs = participants.withColumn("own", F.explode("field")).withColumn(
        "other", F.explode("field")
    )
    return (
        pairs.filter(F.col("own.place") != F.col("other.place"))
        .groupBy(
            F.col("own.member").alias("member"), F.col("other.member").alias("rival")
        )
        .agg(
            F.count("*").alias("duels"),
            F.count_if(F.col("own.place") < F.col("other.place")).alias("wins"),
        )
    )


def _win_probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


class _BandedContests:
    """Accounts for all comparisons in a contest without enumerating pairs, at a cost linear in its size.

    Actual wins are derived from ranks. Expected wins are approximated by binning opponents into narrow
    log-strength bands, each summarised by its count, mean and variance; the error is below 1e-6 wins
    per comparison. The contribution of members tied at the same rank is then subtracted.
    """

    def __init__(self, ranks: DataFrame, contest_cols: Sequence[str]):
        stats = FrequencyStats()
        outcomes = Distribution(ranks, "place", contest_cols).counts.select(
            *contest_cols,
            F.col("value").alias("place"),
            (stats.total - stats.rows).alias("duels"),
            (stats.total - stats.rows - stats.before).alias("wins"),
        )
        self._contest = list(contest_cols)
        self.seats = materialize(
            lookup(ranks, outcomes.filter(F.col("duels") > 0), [*contest_cols, "place"])
        )

    def surpluses(self, log_strengths: DataFrame) -> DataFrame:
        """Return the residual (actual minus expected wins) and curvature (its rate of decrease in log-strength).

        Each member has several rows, which must be summed to get these values.
        """
        participants = lookup(self.seats, log_strengths, ["member"])
        pool_keys = [*self._contest, "sign", "pool_place"]
        pooled_df = participants.withColumn(
            "sign", F.explode(F.lit([1, -1]))
        ).withColumn(
            "pool_place", F.when(F.col("sign") < 0, F.col("place")).otherwise(0)
        )
        bands = pooled_df.groupBy(
            *pool_keys, F.floor(F.col("value") / _BAND_WIDTH).alias("band")
        ).agg(
            (F.count("*") * F.col("sign")).alias("rivals"),
            F.avg("value").alias("centre"),
            F.var_pop("value").alias("spread"),
        )
        win_prob = _win_probability(F.col("value") - F.col("centre"))
        slope = win_prob * (1 - win_prob)
        mean_win_prob = win_prob + F.col("spread") / 2 * slope * (1 - 2 * win_prob)
        expected_df = lookup(pooled_df, bands, pool_keys).select(
            "member",
            "value",
            (-F.col("rivals") * mean_win_prob).alias("surplus"),
            (F.col("rivals") * slope).alias("curvature"),
        )
        actual_df = participants.select(
            "member",
            "value",
            F.col("wins").alias("surplus"),
            F.lit(0.0).alias("curvature"),
        )
        return expected_df.unionByName(actual_df)
