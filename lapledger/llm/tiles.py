"""Run pairwise comparisons within arbitrarily large groups, using tiles of bounded size.

Each group is split into blocks, and a tile is a pair of blocks. A task compares a tile's two blocks
as matrices and returns results per member, so pairs are never materialized as rows and no task has
to hold an entire group in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.operators.joins import lookup
from lapledger.runtime.scratch import materialize


def assign_blocks(
    members_df: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    target_block_load: int,
) -> DataFrame:
    """Add each member's ``block`` and ``partners``, the number of blocks to compare it against.

    ``members_df`` must have a positive ``load`` per row and a ``settled`` flag marking members that
    need not be compared with each other. Members are bucketed by a hash of ``key_col``, targeting an
    average load of ``target_block_load`` per block. Groups with no pairs to compare are dropped.
    """
    settled = F.col("settled")
    open_blocks = F.col("open_blocks")
    settled_blocks = F.col("settled_blocks")
    group_sizes_df = members_df.groupBy(*group_cols).agg(
        F.count("*").alias("members"),
        F.ceil(
            F.sum(F.when(settled, 0).otherwise(F.col("load"))) / target_block_load
        ).alias("open_blocks"),
        F.ceil(
            F.sum(F.when(settled, F.col("load")).otherwise(0)) / target_block_load
        ).alias("settled_blocks"),
    )
    candidate_groups_df = materialize(
        group_sizes_df.filter((F.col("members") > 1) & (open_blocks > 0)).drop(
            "members"
        )
    )
    key_hash = F.xxhash64(key_col)
    return lookup(members_df, candidate_groups_df, group_cols).select(
        *members_df.drop("load", "settled").columns,
        F.when(settled, open_blocks + F.pmod(key_hash, settled_blocks))
        .otherwise(F.pmod(key_hash, open_blocks))
        .alias("block"),
        F.when(settled, open_blocks)
        .otherwise(open_blocks + settled_blocks)
        .alias("partners"),
    )


def compare_tiles(
    blocked_df: DataFrame,
    group_cols: Sequence[str],
    compare_fn: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``compare_fn(tile, left, right)`` on every tile, passing the row indices of its two blocks.

    Filtering on ``left[i] < right[j]`` yields each pair exactly once, even when a block is paired with itself.
    """

    def process_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block").combine_chunks()
        left, right = (
            np.flatnonzero(tile["block"].to_numpy() == tile[side][0].as_py())
            for side in ("left", "right")
        )
        return compare_fn(tile, left, right)

    exploded_df = blocked_df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    )
    tiles_df = exploded_df.withColumns(
        {"left": F.least("block", "partner"), "right": F.greatest("block", "partner")}
    )
    return (
        tiles_df.drop("partner", "partners")
        .groupBy(*group_cols, "left", "right")
        .applyInArrow(process_tile, schema)
    )
