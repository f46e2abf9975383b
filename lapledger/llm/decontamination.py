"""Detect benchmark text in a training corpus with suffix arrays and remove contaminated documents.

Each task splits its documents into shards, builds a word-level suffix array per shard and
binary-searches it for every suffix of every benchmark item. The corpus is never shuffled. Words
are runs of ASCII letters, digits and non-ASCII characters with A-Z lower-cased, and are compared
exactly, not by hash.

A benchmark has the columns ``item_id`` and ``text``. Its size is computed so it can be broadcast in
blocks of about ``block_bytes``; each block takes one pass over the corpus.

Edge cases: null and empty texts have no words and match nothing. Document rows are processed
independently, so duplicate rows and null ids are preserved. Items that share an id count as one
item, and a null item id becomes the empty string. An empty benchmark flags no documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.llm.arrays import lengths_to_offsets, iter_batch_slices, ranges
from lapledger.llm.suffix_array import SENTINEL, SuffixArray
from lapledger.llm.tables import temp_column_name, materialize_to_scratch, text_or_empty
from lapledger.llm.texts import (
    ALPHANUMERIC,
    TokenizedTexts,
    iter_text_slices,
    make_text_udf,
)

_OVERLAP_SCHEMA = "struct<n_words long, matches array<struct<start long, length long, item_id string, item_start long>>>"
_LONGEST_MATCH_SCHEMA = (
    "item_id string, item_start long, length long, doc_id long, start long"
)
_END_OF_ITEM = -1
_OCCURRENCES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class DecontaminationConfig:
    """Contamination thresholds and the shard and block sizes for the search.

    A document word is a hit if it falls within an exact match of ``window`` consecutive words of
    an item, or of an entire shorter item. A document is contaminated if it has at least one hit
    and at least ``hit_percent`` percent of its words are hits.
    """

    window: int = 13
    hit_percent: int = 5
    shard_bytes: int = 2 << 20
    block_bytes: int = 8 << 20


def build_contamination_report(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return contamination statistics for each document row.

    The columns are ``doc_id``, ``n_words``, ``n_hit``, ``items`` (sorted ids, as strings),
    ``contaminated``, ``longest_match`` and ``matches``. Each match is maximal and has a ``start``,
    ``length``, ``item_id`` and ``item_start``, with positions and lengths measured in words.
    """
    overlap = F.col("overlap")
    return _with_overlap(
        docs_df.select("doc_id", "text"), "overlap", benchmark_df, config
    ).select(
        "doc_id",
        overlap["n_words"].alias("n_words"),
        _count_matched_words(overlap).alias("n_hit"),
        F.sort_array(F.array_distinct(overlap["matches"]["item_id"])).alias("items"),
        _is_contaminated(overlap, config).alias("contaminated"),
        F.zeroifnull(F.array_max(overlap["matches"]["length"])).alias("longest_match"),
        F.sort_array(overlap["matches"]).alias("matches"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the rows of ``docs_df`` that are not contaminated."""
    overlap_col = temp_column_name()
    overlap_df = _with_overlap(docs_df, overlap_col, benchmark_df, config)
    return overlap_df.filter(~_is_contaminated(F.col(overlap_col), config)).drop(
        overlap_col
    )


def find_longest_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Find the longest prefix match in the corpus for each benchmark suffix, even if shorter than the window.

    Returns one row per ``item_id`` and ``item_start`` whose first word occurs in the corpus, with the
    maximum ``length`` and its first occurrence, ordered by ``doc_id`` (nulls last) and ``start``.
    """

    def search_block(block: Broadcast) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            benchmark_block = _BenchmarkBlock(block.value, config.window)
            for batch in batches:
                for row_slice in iter_text_slices(batch["text"], config.shard_bytes):
                    yield benchmark_block.longest_in(batch[row_slice].sort_by("doc_id"))

        return docs_df.select(
            F.col("doc_id").cast("long"), text_or_empty().alias("text")
        ).mapInArrow(search_partition, _LONGEST_MATCH_SCHEMA)

    shard_matches_df = reduce(
        DataFrame.unionByName,
        map(
            search_block, _broadcast_benchmark_blocks(benchmark_df, config.block_bytes)
        ),
    )
    sort_key = F.struct(-F.col("length"), F.isnull("doc_id"), "doc_id", "start")
    best_match = F.min_by(F.struct("length", "doc_id", "start"), sort_key)
    return (
        shard_matches_df.groupBy("item_id", "item_start")
        .agg(best_match.alias("best"))
        .select("item_id", "item_start", "best.*")
    )


def _broadcast_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    items_df = benchmark_df.select(
        text_or_empty("item_id").alias("item_id"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = items_df.agg(
        F.zeroifnull(F.sum(F.octet_length("item_id") + F.octet_length("text")))
    ).first()[0]
    num_blocks = max(1, math.ceil(total_bytes / block_bytes))
    for block_id in range(num_blocks):
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        yield benchmark_df.sparkSession.sparkContext.broadcast(block_df.toArrow())


def _with_overlap(
    docs_df: DataFrame,
    output_col: str,
    benchmark_df: DataFrame,
    config: DecontaminationConfig,
) -> DataFrame:
    def compute_overlap(block: Broadcast) -> Column:
        overlap_udf = make_text_udf(
            lambda: _BenchmarkBlock(block.value, config.window).overlap_of,
            _OVERLAP_SCHEMA,
            config.shard_bytes,
        )
        return overlap_udf(text_or_empty())

    blocks = _broadcast_benchmark_blocks(benchmark_df, config.block_bytes)
    overlap_df = docs_df.withColumn(output_col, compute_overlap(next(blocks)))
    for block in blocks:
        # Materialize between passes so a task never holds several blocks at once.
        matches = F.concat(
            F.col(output_col)["matches"], compute_overlap(block)["matches"]
        )
        overlap_df = materialize_to_scratch(overlap_df).rows.withColumn(
            output_col, F.col(output_col).withField("matches", matches)
        )
    return overlap_df


def _count_matched_words(overlap: Column) -> Column:
    """Count the words covered by at least one match."""

    def merge_interval(acc: Column, match: Column) -> Column:
        covered_end = F.greatest(acc["reach"], match["start"] + match["length"])
        new_hits = covered_end - F.greatest(acc["reach"], match["start"])
        return F.struct(
            (acc["hit"] + new_hits).alias("hit"), covered_end.alias("reach")
        )

    initial_state = F.struct(
        F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("reach")
    )
    return F.aggregate(F.sort_array(overlap["matches"]), initial_state, merge_interval)[
        "hit"
    ]


def _is_contaminated(overlap: Column, config: DecontaminationConfig) -> Column:
    return (F.size(overlap["matches"]) > 0) & (
        100 * _count_matched_words(overlap) >= config.hit_percent * overlap["n_words"]
    )


def _append_delimiters(
    word_ids: np.ndarray, word_counts: np.ndarray, delimiter: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append a delimiter to each text's word ids and return the sequence with its text offsets."""
    offsets = lengths_to_offsets(word_counts + 1)
    sequence = np.full(offsets[-1], delimiter, np.int32)
    sequence[ranges(offsets[:-1], word_counts)] = word_ids
    return sequence, offsets


def _locate(
    positions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert each flat position to a text index and a position within that text."""
    text_indices = np.searchsorted(offsets, positions, side="right") - 1
    return text_indices, positions - offsets[text_indices]


class _BenchmarkBlock:
    """A benchmark block encoded as a sequence of word ids for matching against corpus shards."""

    def __init__(self, block: pa.Table, window: int):
        words = TokenizedTexts(block["text"].combine_chunks(), ALPHANUMERIC)
        encoded = words.spellings().dictionary_encode()
        self._item_ids = block["item_id"].combine_chunks()
        self._vocabulary = encoded.dictionary
        self._words, self._edges = _append_delimiters(
            encoded.indices.to_numpy() + 1, words.counts, _END_OF_ITEM
        )
        self._suffixes = np.flatnonzero(self._words != _END_OF_ITEM)
        self._window = window
        self._window_at = np.repeat(np.minimum(words.counts, window), words.counts + 1)
        self._longest_item = int(words.counts.max(initial=1))

    def overlap_of(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count and its matches that span at least one window."""
        suffix_array, offsets = self._index(texts)
        suffixes, positions = self._match_starts(suffix_array)
        lengths = self._window_at[suffixes]
        active = np.arange(len(suffixes))
        while len(active):
            active_lengths = lengths[active]
            active = active[
                self._words[suffixes[active] + active_lengths]
                == suffix_array.ids[positions[active] + active_lengths]
            ]
            lengths[active] += 1
        item_indices, item_starts = _locate(suffixes, self._edges)
        matches = pa.StructArray.from_arrays(
            [
                _locate(positions, offsets)[1],
                lengths,
                self._item_ids.take(item_indices),
                item_starts,
            ],
            ["start", "length", "item_id", "item_start"],
        )
        matches_per_text = pa.ListArray.from_arrays(
            np.searchsorted(positions, offsets).astype(np.int32), matches
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets) - 1, matches_per_text], ["n_words", "matches"]
        )

    def longest_in(self, shard: pa.RecordBatch) -> pa.RecordBatch:
        """Return the length and first occurrence of each suffix's longest match in the shard."""
        suffix_array, offsets = self._index(shard["text"])
        lengths, low, high = np.zeros((3, len(self._words)), np.int64)
        for result in suffix_array.search(self._words, self._suffixes):
            lengths[result.patterns], low[result.patterns], high[result.patterns] = (
                result.length,
                result.low,
                result.high,
            )
        suffixes = np.flatnonzero(lengths)
        intervals, interval_indices = np.unique(
            np.column_stack([low, high])[suffixes], axis=0, return_inverse=True
        )
        first_positions = np.minimum.reduceat(
            np.append(suffix_array.order, 0), intervals.ravel()
        )[::2]
        item_indices, item_starts = _locate(suffixes, self._edges)
        doc_indices, doc_starts = _locate(first_positions[interval_indices], offsets)
        return pa.record_batch(
            [
                self._item_ids.take(item_indices),
                item_starts,
                lengths[suffixes],
                shard["doc_id"].take(doc_indices),
                doc_starts,
            ],
            ["item_id", "item_start", "length", "doc_id", "start"],
        )

    def _index(self, texts: pa.Array) -> tuple[SuffixArray, np.ndarray]:
        """Build the suffix array and text offsets. Out-of-vocabulary words cannot match, so they terminate a suffix."""
        words = TokenizedTexts(texts, ALPHANUMERIC)
        vocab_indices = pc.index_in(words.spellings(), value_set=self._vocabulary)
        word_ids, offsets = _append_delimiters(
            vocab_indices.fill_null(SENTINEL - 1).to_numpy() + 1, words.counts, SENTINEL
        )
        return SuffixArray(word_ids, self._longest_item), offsets

    def _match_starts(self, suffix_array: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the benchmark and shard positions of left-maximal window matches, in shard order."""
        starts = [np.empty((2, 0), np.int64)]
        for result in islice(
            suffix_array.search(self._words, self._suffixes), self._window
        ):
            is_full_window = self._window_at[result.patterns] == result.length
            windows = result.patterns[is_full_window]
            low = result.low[is_full_window]
            counts = (result.high - result.low)[is_full_window]
            for batch in iter_batch_slices(counts, _OCCURRENCES_PER_BATCH):
                pairs = np.stack(
                    [
                        np.repeat(windows[batch], counts[batch]),
                        suffix_array.order[ranges(low[batch], counts[batch])],
                    ]
                )
                starts.append(
                    pairs[
                        :, self._words[pairs[0] - 1] != suffix_array.ids[pairs[1] - 1]
                    ]
                )
        suffixes, positions = np.concatenate(starts, axis=1)
        sort_order = np.argsort(positions)
        return suffixes[sort_order], positions[sort_order]
