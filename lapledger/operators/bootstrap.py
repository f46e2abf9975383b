"""Percentile bootstrap confidence intervals (Efron 1979), computed without materializing the resamples.

Resampling ``n`` rows ten thousand times is too expensive for a large table. Both operators sample
the statistic directly from its exact bootstrap distribution, given the counts per distinct value.
Sampling is seeded by group and batch, so results are deterministic across reruns and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.operators.distribution import Distribution, FrequencyStats, value_counts
from lapledger.operators.joins import lookup
from lapledger.runtime.scratch import materialize

_VALUES_PER_SHARD = 1024
_RESAMPLES_PER_BATCH = 2500
_GROUP_COLUMN = "_group"


def _group_seed(group_cols: Sequence[str], seed: int) -> Column:
    """Return a non-negative random seed per group. It also serves as the key when there are no grouping columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *group_cols), 1)


def _percentile_interval(
    replicates_df: DataFrame, group_cols: Sequence[str], level: float
) -> DataFrame:
    """Compute the percentile interval of each group's replicates. The replicate count is independent of data size."""
    tail_prob = (1 - level) / 2
    bounds = F.percentile("replicate", [tail_prob, 1 - tail_prob])
    intervals_df = replicates_df.groupBy(_GROUP_COLUMN, *group_cols).agg(
        F.max("n").alias("n"),
        F.max("estimate").alias("estimate"),
        bounds[0].alias("ci_low"),
        bounds[1].alias("ci_high"),
    )
    return intervals_df.drop(_GROUP_COLUMN)


def median_interval(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    *,
    resamples: int,
    seed: int,
    level: float = 0.95,
) -> DataFrame:
    """Return each group's size (``n``), median (``estimate``) and confidence interval (``ci_low``, ``ci_high``).

    A resample's k-th order statistic is the original value at rank ``n * U``, where U, the k-th
    smallest of ``n`` uniform variates, follows a Beta distribution. Each resample therefore needs
    only two random draws and two lookups by rank.
    """

    @F.pandas_udf("array<array<long>>")
    def sample_median_ranks(
        group_seeds: pd.Series, group_sizes: pd.Series
    ) -> pd.Series:
        def sample_group(group_seed: int, n: int) -> list[list[int]]:
            rng = np.random.default_rng(group_seed)
            k = (n + 1) // 2
            lower = rng.beta(k, n + 1 - k, resamples)
            upper = (
                lower + (1 - lower) * rng.beta(1, n - k, resamples)
                if 2 * k == n
                else lower
            )
            return (
                np.minimum(np.column_stack([lower, upper]) * n, n - 1)
                .astype(np.int64)
                .tolist()
            )

        return pd.Series(map(sample_group, group_seeds, group_sizes), dtype=object)

    keys = [_GROUP_COLUMN, *group_cols]
    stats = FrequencyStats()
    counts_df = Distribution(df, value_col, group_cols).counts.withColumn(
        _GROUP_COLUMN, _group_seed(group_cols, seed)
    )

    def bucketize_rank(rank: Column, n: Column) -> Column:
        """Bucket a rank for the range join. Sampled ranks span a few ``sqrt(n)``, giving a few hundred join keys."""
        return F.floor(rank / F.ceil(F.sqrt(n) / 64))

    first_rank = stats.before
    last_rank = stats.before + stats.rows - 1
    rank_ranges_df = counts_df.select(
        *keys,
        stats.value.alias("value"),
        first_rank.alias("first_place"),
        last_rank.alias("last_place"),
        F.explode(
            F.sequence(
                bucketize_rank(first_rank, stats.total),
                bucketize_rank(last_rank, stats.total),
            )
        ).alias("block"),
    )
    group_stats_df = counts_df.groupBy(*keys).agg(
        stats.size().alias("n"), stats.quantile(0.5).alias("estimate")
    )
    sampled_ranks_df = (
        group_stats_df.select(
            "*",
            F.posexplode(sample_median_ranks(_GROUP_COLUMN, "n")).alias(
                "resample", "places"
            ),
        )
        .select(*group_stats_df.columns, "resample", F.explode("places").alias("place"))
        .withColumn("block", bucketize_rank(F.col("place"), F.col("n")))
    )
    medians_df = (
        sampled_ranks_df.join(rank_ranges_df, [*keys, "block"])
        .where(F.col("place").between(F.col("first_place"), F.col("last_place")))
        .groupBy(*group_stats_df.columns, "resample")
        .agg(F.avg("value").alias("replicate"))
    )
    return _percentile_interval(medians_df, group_cols, level)


def mean_interval(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    *,
    resamples: int,
    seed: int,
    level: float = 0.95,
) -> DataFrame:
    """Return each group's size (``n``), mean (``estimate``) and confidence interval (``ci_low``, ``ci_high``).

    A resample is a multinomial draw over the distinct values, which are hash-partitioned into shards
    of bounded size. All shards of a group use the same seed to draw the per-shard sample sizes, and
    then sample their own rows independently.
    """

    @F.pandas_udf("array<double>")
    def sample_shard_sums(shards: pd.DataFrame) -> pd.Series:
        def sample_shard(shard) -> np.ndarray:
            batch_size = min(
                _RESAMPLES_PER_BATCH, resamples - shard.batch * _RESAMPLES_PER_BATCH
            )
            group_rng = np.random.default_rng([shard.group, shard.batch, 0])
            shard_rng = np.random.default_rng(
                [shard.group, shard.batch, shard.shard_no]
            )
            sample_sizes = group_rng.multinomial(
                shard.n, shard.shard_sizes / shard.n, batch_size
            )[:, shard.shard_no - 1]
            return (
                shard_rng.multinomial(
                    sample_sizes, shard.frequencies / shard.frequencies.sum()
                )
                @ shard.levels
            )

        return pd.Series(map(sample_shard, shards.itertuples()), dtype=object)

    keys = [_GROUP_COLUMN, *group_cols]
    values_df = df.select(
        _group_seed(group_cols, seed).alias(_GROUP_COLUMN),
        *group_cols,
        F.col(value_col).cast("double").alias(value_col),
    )
    shards_df = _shard_value_counts(
        materialize(value_counts(values_df, value_col, keys)), keys
    )
    batch_ids = F.sequence(
        F.lit(0), F.lit(math.ceil(resamples / _RESAMPLES_PER_BATCH) - 1)
    )
    udf_input = F.struct(
        F.col(_GROUP_COLUMN).alias("group"),
        "batch",
        "shard_no",
        "n",
        "shard_sizes",
        "frequencies",
        "levels",
    )
    means_df = (
        shards_df.withColumn("batch", F.explode(batch_ids))
        .repartition(_GROUP_COLUMN, "shard_no", "batch")
        .select(
            *keys,
            "n",
            "estimate",
            "batch",
            F.posexplode(sample_shard_sums(udf_input)).alias("resample", "part"),
        )
        .groupBy(*keys, "n", "estimate", "batch", "resample")
        .agg((F.sum("part") / F.col("n")).alias("replicate"))
    )
    return _percentile_interval(means_df, group_cols, level)


def _shard_value_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per shard of a group's distinct values, including the sizes of all shards in the group.

    A group with ``d`` distinct values has at most ``sqrt(d)`` shards, which keeps both the value and shard size arrays small.
    """
    num_distinct = F.count("*")
    num_shards_df = counts_df.groupBy(*keys).agg(
        F.ceil(F.least(num_distinct / _VALUES_PER_SHARD, F.sqrt(num_distinct))).alias(
            "shards"
        )
    )
    by_shard = lookup(counts_df, num_shards_df, keys).groupBy(
        *keys, F.pmod(F.xxhash64("value"), F.col("shards")).alias("shard")
    )
    shards_df = by_shard.agg(
        F.sort_array(F.collect_list(F.struct("value", "rows"))).alias("cells"),
        F.sum("rows").alias("rows"),
        F.sum(F.col("rows") * F.col("value")).alias("mass"),
    )
    group_stats_df = shards_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("shard", "rows"))).alias("sizes"),
        F.sum("rows").alias("n"),
        (F.sum("mass") / F.sum("rows")).alias("estimate"),
    )
    return lookup(shards_df, group_stats_df, keys).select(
        *keys,
        F.col("cells.value").alias("levels"),
        F.col("cells.rows").alias("frequencies"),
        F.array_position("sizes.shard", F.col("shard")).alias("shard_no"),
        F.col("sizes.rows").alias("shard_sizes"),
        "n",
        "estimate",
    )
