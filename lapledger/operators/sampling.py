"""Reproducible random splits and permutations of keyed rows.

Randomness comes from a seeded hash of the key, so results are independent of partitioning
and row order, and are deterministic across task retries.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.operators.checks import check_counts
from lapledger.operators.ranking import with_row_numbers

TRAIN, TEST = "train", "test"
TEST_PERCENT = 20
NUM_FOLDS = 5

_SLICES_PER_PARTITION = 16
_SWAP_ROUNDS = 20


def with_random_row_numbers(df: DataFrame, key: str, seed: int, salt: str) -> DataFrame:
    """Add ``row_no`` in random order, along with ``row_total``. Each ``salt`` gives an independent ordering.

    Hashes are uniform, so their leading bits define evenly sized range buckets without sampling.
    ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prefix_bits = (num_partitions * _SLICES_PER_PARTITION).bit_length()
    hashed_df = df.withColumn("_draw", F.xxhash64(F.lit(salt), F.lit(seed), key))
    return with_row_numbers(
        hashed_df, ["_draw", key], slices=F.shiftright("_draw", 64 - prefix_bits)
    ).drop("_draw")


def assign_holdout_split(
    df: DataFrame,
    key: str,
    seed: int,
    test_percent: int = TEST_PERCENT,
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Add ``split`` and, for training rows, ``fold``. ``key`` must hold unique, consecutive integers.

    The test set has exactly ``test_percent`` percent of the rows, rounded up, and fold sizes differ by
    at most one. ``randomSplit`` guarantees neither. Row indices are permuted without a shuffle using the
    swap-or-not cipher (Hoang, Morris and Rogaway 2012): each round pairs indices by a random
    reflection and hashes each pair to decide whether to swap them.
    """
    row_count = max(1, df.count())
    index = F.col("_place")
    rng = random.Random(seed)
    indexed_df = df.withColumn("_place", F.pmod(key, F.lit(row_count)))
    for _ in range(_SWAP_ROUNDS):
        partner_index = F.pmod(rng.randrange(row_count) - index, F.lit(row_count))
        should_swap = (
            F.xxhash64(F.lit(rng.getrandbits(62)), F.greatest(index, partner_index)) < 0
        )
        indexed_df = indexed_df.withColumn(
            "_place", F.when(should_swap, partner_index).otherwise(index)
        )
    is_test = index * 100 < row_count * test_percent
    return indexed_df.select(
        *df.columns,
        F.when(is_test, TEST).otherwise(TRAIN).alias("split"),
        F.when(~is_test, index % num_folds).alias("fold"),
    )


def check_holdout(
    df: DataFrame, split_df: DataFrame, key: str, test_percent: int = TEST_PERCENT
) -> DataFrame:
    """Check that the train and test sets are disjoint, cover exactly the rows of ``df`` and have the expected sizes."""
    split = F.col("split")
    source_count = F.col("sources")
    train_count = F.col("trains")
    test_count = F.col("tests")
    counts_by_key = (
        split_df.select(key, split)
        .unionByName(df.select(key), allowMissingColumns=True)
        .groupBy(key)
        .agg(
            F.count_if(split.isNull()).alias("sources"),
            F.count_if(split == TRAIN).alias("trains"),
            F.count_if(split == TEST).alias("tests"),
        )
    )
    totals = counts_by_key.agg(
        F.sum(source_count).alias("sources"),
        F.sum(test_count).alias("tests"),
        F.count_if((train_count > 0) & (test_count > 0)).alias("shared"),
        F.count_if(train_count + test_count != source_count).alias("unaccounted"),
    )
    failure_counts = {
        "sets_disjoint": F.col("shared"),
        "sets_complete": F.col("unaccounted"),
        "sizes_exact": F.abs(test_count - F.ceil(source_count * test_percent / 100)),
    }
    return check_counts(totals, source_count, failure_counts)


def with_permuted_columns(
    df: DataFrame, key: str, columns: Sequence[str], seed: int
) -> DataFrame:
    """Add ``shuffled_<column>`` for each column, with its values randomly permuted across all rows."""
    target_df = with_random_row_numbers(df, key, seed, "take")
    source_df = with_random_row_numbers(df, key, seed, "give")
    permuted_df = source_df.select(
        "row_no", *(F.col(name).alias(f"shuffled_{name}") for name in columns)
    )
    return target_df.join(permuted_df, "row_no").drop("row_no", "row_total")
