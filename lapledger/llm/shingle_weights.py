"""Exact TF-IDF weights for the word shingles of every text in a corpus.

A corpus has about as many distinct shingles as words, so their frequencies are too large to
broadcast and too expensive to join row by row. Instead, the texts are sharded. Each shard
pre-aggregates its shingle counts and shuffles them as packed arrays, partitioned by hash range
(``owner``). Each partition sums the counts and returns IDF values only for shingles that occur in
multiple texts; all others are known to be unique. This avoids skew: even a shingle that occurs in
a third of the corpus is sent to its partition only once per shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.llm.arrays import unique_per_segment, lengths_to_offsets, is_run_start
from lapledger.llm.tables import materialize_to_scratch
from lapledger.llm.texts import ALPHANUMERIC, TokenizedTexts, iter_text_slices, shingles

_SHARD_COUNTS_SCHEMA = "owner long, shard long, shingles binary, holders binary"
_SHARD_IDF_SCHEMA = "shard long, shingles binary, idf binary"


class WeightedShingles(NamedTuple):
    """The distinct shingles of each text in a batch, flattened. Text ``i`` occupies ``edges[i]:edges[i + 1]``."""

    rows: pa.Table
    edges: np.ndarray
    shingles: np.ndarray
    tf: np.ndarray
    idf: np.ndarray
    is_shared: np.ndarray


def inverse_document_frequency(doc_freqs: np.ndarray, num_texts: int) -> np.ndarray:
    """Compute the smoothed IDF of shingles that occur in ``doc_freqs`` out of ``num_texts`` texts."""
    return (1 + np.log((1 + num_texts) / (1 + doc_freqs))).astype(np.float32)


def unpack_arrays(
    packed: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column of packed arrays into the flattened values and the array length of each row."""
    lengths = pc.binary_length(packed).to_numpy() // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(packed.to_pylist()), dtype), lengths


def map_weighted_shingles(
    texts: DataFrame,
    shingle_words: int,
    shard_bytes: int,
    batch_fn: Callable[[WeightedShingles], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``batch_fn`` to the weighted shingles of all texts, in small batches.

    ``texts`` must be a materialized table with columns ``text``, ``size`` (in bytes) and ``text_no``,
    a sequential row number in storage order.
    """
    num_texts, total_bytes = texts.agg(
        F.count("*"), F.zeroifnull(F.sum("size"))
    ).first()
    texts_per_shard = max(1, shard_bytes * num_texts // max(1, total_bytes))
    num_partitions = max(1, math.ceil(2 * total_bytes / shard_bytes))
    sharded = texts.withColumn(
        "shard", F.call_function("div", F.col("text_no"), F.lit(texts_per_shard))
    )

    def iter_shingles(
        column: pa.Array,
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        for rows in iter_text_slices(column):
            words = TokenizedTexts(column[rows], ALPHANUMERIC)
            yield rows, *unique_per_segment(
                *shingles(words.hashes(), words.edges, shingle_words)
            )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            for start, stop in pairwise(
                [*np.flatnonzero(is_run_start(shard_ids)), len(shard_ids)]
            ):
                hashes = np.concatenate(
                    [
                        distinct
                        for _, distinct, _, _ in iter_shingles(
                            batch["text"][start:stop]
                        )
                    ]
                )
                yield _partition_shingle_counts(
                    shard_ids[start],
                    *np.unique(hashes, return_counts=True),
                    num_partitions,
                )

    def apply_weights(shard: pa.Table, idf_table: pa.Table) -> pa.Table:
        shared_hashes, first_indices = np.unique(
            unpack_arrays(idf_table["shingles"], np.uint64)[0], return_index=True
        )
        idf = np.append(
            unpack_arrays(idf_table["idf"], np.float32)[0][first_indices],
            inverse_document_frequency(np.ones(1), num_texts),
        )
        index, results = pd.Index(shared_hashes), []
        for rows, distinct, tf, offsets in iter_shingles(
            shard["text"].combine_chunks()
        ):
            positions = index.get_indexer(distinct)
            results.append(
                batch_fn(
                    WeightedShingles(
                        shard[rows],
                        offsets,
                        distinct,
                        tf,
                        idf[positions],
                        positions >= 0,
                    )
                )
            )
        return pa.concat_tables(results)

    shard_counts = sharded.select("shard", "text").mapInArrow(
        count_shingles, _SHARD_COUNTS_SCHEMA
    )
    shard_idf = shard_counts.groupBy("owner").applyInArrow(
        lambda counts: _compute_shard_idf(counts, num_texts), _SHARD_IDF_SCHEMA
    )
    return (
        sharded.groupBy("shard")
        .cogroup(materialize_to_scratch(shard_idf).rows.groupBy("shard"))
        .applyInArrow(apply_weights, schema)
    )


def _pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _partition_shingle_counts(
    shard_id: int, hashes: np.ndarray, doc_freqs: np.ndarray, num_partitions: int
) -> pa.RecordBatch:
    """Split a shard's sorted shingle hashes and their counts into one row per non-empty hash range."""
    partition_ids = (((hashes >> 32) * np.uint64(num_partitions)) >> 32).view(np.int64)
    offsets = np.append(np.flatnonzero(is_run_start(partition_ids)), len(hashes))
    return pa.record_batch(
        {
            "owner": partition_ids[offsets[:-1]],
            "shard": np.full(len(offsets) - 1, shard_id),
            "shingles": _pack_arrays(hashes, offsets),
            "holders": _pack_arrays(doc_freqs.astype(np.uint32), offsets),
        }
    )


def _compute_shard_idf(shard_counts: pa.Table, num_texts: int) -> pa.Table:
    hashes, lengths = unpack_arrays(shard_counts["shingles"], np.uint64)
    codes, _ = pd.factorize(hashes)
    doc_freqs = np.bincount(
        codes, unpack_arrays(shard_counts["holders"], np.uint32)[0]
    )[codes]
    shared_indices = np.flatnonzero(doc_freqs > 1)
    offsets = np.searchsorted(shared_indices, lengths_to_offsets(lengths))
    columns = {
        "shard": shard_counts["shard"],
        "shingles": _pack_arrays(hashes[shared_indices], offsets),
        "idf": _pack_arrays(
            inverse_document_frequency(doc_freqs[shared_indices], num_texts), offsets
        ),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)
