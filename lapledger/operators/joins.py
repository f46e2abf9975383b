"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType

from lapledger.runtime.scratch import materialize

_MAX_PACKED_BYTES = 96 << 20
_BYTES_PER_BLOCK = 64


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``df`` to ``lookup_df`` on the given keys; null keys never match.

    Spark broadcasts the lookup table if its measured size is small enough. Otherwise adaptive query
    execution splits skewed partitions, but only if the join does not share its partitioning with an
    upstream or downstream aggregate or window. The first join key is therefore wrapped in a
    one-to-one expression, which gives the join its own partitioning.
    """
    key_aliases = {key: f"_parent_{key}" for key in on}
    first_key, *other_keys = on
    is_integral = all(
        isinstance(side.schema[first_key].dataType, IntegralType)
        for side in (df, lookup_df)
    )

    def wrap_key(name: str) -> Column:
        return (
            F.bitwise_not(name) if is_integral else F.struct(F.col(name).alias("key"))
        )

    conditions = [
        wrap_key(first_key) == wrap_key(key_aliases[first_key]),
        F.col(key_aliases[first_key]).isNotNull(),
    ]
    conditions += [F.col(key) == F.col(key_aliases[key]) for key in other_keys]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def semi_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join key appears in ``keys_df``, which may contain duplicates."""
    return lookup(df, keys_df.select(*on).distinct(), on, "left_semi")


class PackedLookupTable:
    """A materialized lookup table with an integer ``key`` and a few integer or boolean columns, packed for broadcast.

    Each block of 64 ids is stored as one row: a bitmask of the ids present and an array per column. This uses far less
    memory than a row per id, so millions of entries can be broadcast to avoid a shuffle. A table that still exceeds
    ``max_bytes``, has duplicate keys or has other column types falls back to :func:`lookup`, with the same result.
    """

    def __init__(
        self, lookup_df: DataFrame, key: str, max_bytes: int = _MAX_PACKED_BYTES
    ):
        self._parent = materialize(lookup_df.dropna(subset=[key]))
        self._key = key
        self._packed = None
        self._columns = lookup_df.drop(key).columns
        dtypes = [
            field.dataType
            for field in lookup_df.drop(key).schema
            if field.dataType != BooleanType()
        ]
        if not all(
            isinstance(dtype, IntegralType)
            for dtype in (lookup_df.schema[key].dataType, *dtypes)
        ):
            return
        blocks = self._parent.groupBy(self._run().alias("_run"))
        id_mask = F.bit_or(self._bit()).alias("_ids")
        estimated_bytes = F.sum(
            _BYTES_PER_BLOCK + 8 * len(self._columns) * F.col("rows")
        )
        block_counts = blocks.agg(id_mask, F.count("*").alias("rows"))
        if block_counts.agg(
            (estimated_bytes <= max_bytes)
            & F.every(F.bit_count("_ids") == F.col("rows"))
        ).first()[0]:
            sorted_rows = F.sort_array(F.collect_list(F.struct(key, *self._columns)))
            self._packed = materialize(
                blocks.agg(
                    id_mask, *(sorted_rows[name].alias(name) for name in self._columns)
                )
            )

    def lookup(self, df: DataFrame) -> DataFrame:
        """Left-join the lookup table's columns onto ``df``; they are null for unmatched keys."""
        if self._packed is None or not isinstance(
            df.schema[self._key].dataType, IntegralType
        ):
            return lookup(df, self._parent, [self._key], "left")
        id_mask = F.col("_ids")
        index = F.when(
            id_mask.bitwiseAND(self._bit()) != 0,
            F.bit_count(id_mask.bitwiseAND(F.bitwise_not(self._bit(-1)))),
        )
        joined_df = df.join(
            F.broadcast(self._packed), self._run() == F.col("_run"), "left"
        )
        return joined_df.select(
            *df.columns, *(F.get(name, index).alias(name) for name in self._columns)
        )

    def _run(self) -> Column:
        return F.shiftright(F.col(self._key).cast("long"), 6)

    def _bit(self, pattern: int = 1) -> Column:
        """Left-shift ``pattern`` by the key's offset within its block."""
        return F.call_function(
            "shiftleft",
            F.lit(pattern).cast("long"),
            F.pmod(self._key, F.lit(64)).cast("int"),
        )
