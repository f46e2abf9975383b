"""Key counting and text scoring for count-based language models.

A model maps each text to a sequence of 64-bit keys and each key to numeric values, which are summed
to score the text. The key table grows with the corpus and is never collected. A bounded number of
the most frequent keys are broadcast and looked up map-side. Only the remaining keys go through a
join, so neither hot keys nor texts are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.llm.arrays import unique_per_segment, is_run_start, segment_sums
from lapledger.llm.tables import materialize_to_scratch, text_or_empty
from lapledger.llm.texts import iter_text_slices, make_text_udf
from lapledger.operators.joins import lookup
from lapledger.runtime.scratch import materialize, scratch_scope

MAX_BROADCAST_KEYS = 1 << 20

_MAX_BUFFERED_COUNTS = 2_000_000
_ROWS_PER_BATCH = 100_000

# Maps texts to a flat array of keys and the offsets that delimit each text.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class CountBasedModel(Protocol):
    """Model interface for scoring: a key extractor, the training ``counts`` and per-key values."""

    keys_of: KeyExtractor
    counts: DataFrame

    def values(self, keys_df: DataFrame) -> DataFrame:
        """Add the numeric columns to be summed to a DataFrame of distinct ``key``s, including unseen ones."""


def count_keys(docs_df: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return each ``key`` in the texts with its ``count``, pre-aggregating each partition in bounded memory."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], 2 << 20):
                buffer.append(
                    np.unique(
                        extract_keys(batch["text"][row_slice])[0], return_counts=True
                    )
                )
                if sum(len(keys) for keys, _ in buffer) > _MAX_BUFFERED_COUNTS:
                    buffer = [_merge_counts(buffer)]
                    if 2 * len(buffer[0][0]) > _MAX_BUFFERED_COUNTS:
                        yield from _to_record_batches(*buffer.pop())
        if buffer:
            yield from _to_record_batches(*_merge_counts(buffer))

    partial_counts_df = docs_df.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "key long, count long"
    )
    return materialize_to_scratch(
        partial_counts_df.groupBy("key").agg(F.sum("count").alias("count"))
    ).rows


def score_texts(
    docs_df: DataFrame,
    models: Mapping[str, CountBasedModel],
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return each row's ``doc_id`` and one struct per model with the text's key count (``keys``) and value sums."""
    with scratch_scope() as scope:
        top_keys = {
            name: _collect_top_keys(model, broadcast_keys)
            for name, model in models.items()
        }
        partial_scores_df = materialize_to_scratch(
            docs_df.select(
                "doc_id",
                F.monotonically_increasing_id().alias("row_no"),
                *(
                    _sum_broadcast_values(top_keys[name], model.keys_of, docs_df).alias(
                        name
                    )
                    for name, model in models.items()
                ),
            )
        ).rows
        scored_df = partial_scores_df.select(
            "doc_id", "row_no", *(F.col(name)["sums"].alias(name) for name in models)
        )
        for name, model in models.items():
            measures, broadcast_scores = top_keys[name].column_names[1:], F.col(name)
            rare_keys_df = partial_scores_df.select(
                "row_no", F.inline(broadcast_scores["rare"])
            )
            rare_values_df = lookup(
                rare_keys_df,
                materialize(model.values(rare_keys_df.select("key").distinct())),
                ["key"],
            )
            rare_sums = F.struct(
                *(
                    F.sum(F.col("times") * F.col(measure)).alias(measure)
                    for measure in measures
                )
            )
            totals = [
                (
                    broadcast_scores[measure] + F.zeroifnull(F.col("rest")[measure])
                ).alias(measure)
                for measure in measures
            ]
            scored_df = scored_df.join(
                rare_values_df.groupBy("row_no").agg(rare_sums.alias("rest")),
                "row_no",
                "left",
            )
            scored_df = scored_df.withColumn(
                name, F.struct(broadcast_scores["keys"].alias("keys"), *totals)
            ).drop("rest")
        return scope.keep(scored_df.drop("row_no"))


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    sort_order = np.argsort(keys, kind="stable")
    keys = keys[sort_order]
    offsets = np.append(np.flatnonzero(is_run_start(keys)), len(keys))
    return keys[offsets[:-1]], segment_sums(counts[sort_order], offsets, np.int64)


def _to_record_batches(keys: np.ndarray, counts: np.ndarray) -> list[pa.RecordBatch]:
    return pa.table({"key": keys, "count": counts}).to_batches(_ROWS_PER_BATCH)


def _collect_top_keys(model: CountBasedModel, max_keys: int) -> pa.Table:
    """Collect values for up to ``max_keys`` of the most frequent keys, taking whole buckets of a frequency histogram."""
    frequency_bucket = F.floor(4 * F.log2("count"))
    histogram = model.counts.groupBy(frequency_bucket).count().collect()
    min_bucket, total_keys = float("inf"), 0
    for bucket, num_keys in sorted(histogram, reverse=True):
        if (total_keys := total_keys + num_keys) > max_keys:
            break
        min_bucket = bucket
    return materialize(
        model.values(model.counts.where(frequency_bucket >= min_bucket).select("key"))
    ).toArrow()


def _sum_broadcast_values(
    top_keys: pa.Table, extract_keys: KeyExtractor, docs_df: DataFrame
) -> Column:
    """Return each text's ``sums`` over keys in ``top_keys``, plus its remaining ``rare`` keys and their counts (``times``)."""
    measures = top_keys.column_names[1:]
    broadcast_lookup = docs_df.sparkSession.sparkContext.broadcast(
        {"key": pd.Index(top_keys["key"].to_numpy())}
        | {name: np.append(top_keys[name].to_numpy(), 0.0) for name in measures}
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        keys, offsets = extract_keys(texts)
        indices = broadcast_lookup.value["key"].get_indexer(keys)
        totals = [
            segment_sums(broadcast_lookup.value[name][indices], offsets)
            for name in measures
        ]
        unmatched = np.flatnonzero(indices < 0)
        rare_keys, rare_counts, rare_offsets = unique_per_segment(
            keys[unmatched], np.searchsorted(unmatched, offsets)
        )
        rare_entries = pa.StructArray.from_arrays(
            [rare_keys, rare_counts], ["key", "times"]
        )
        return pa.StructArray.from_arrays(
            [
                pa.StructArray.from_arrays(
                    [np.diff(offsets), *totals], ["keys", *measures]
                ),
                pa.ListArray.from_arrays(rare_offsets.astype(np.int32), rare_entries),
            ],
            ["sums", "rare"],
        )

    fields = ", ".join(f"{name} double" for name in measures)
    result_type = f"struct<sums struct<keys long, {fields}>, rare array<struct<key long, times long>>>"
    return make_text_udf(lambda: score_batch, result_type)(text_or_empty())
