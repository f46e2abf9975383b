"""Group and deduplicate near-duplicate documents using weighted MinHash LSH.

Each text is represented as a set of word shingles, weighted by TF-IDF to down-weight boilerplate.
Two texts are linked if their exact weighted Jaccard similarity meets the threshold.

Duplicates inflate the frequency of their own shingles, so under plain IDF the weight of an edit
would grow with group size. Each text therefore has an IDF ceiling based on the bulk of its
shingles, and within a pair all shingle weights are capped at the lower of the two ceilings.
Shingles with an IDF below that cap are still down-weighted.

1. Remove exact duplicates. Frequencies are computed over the distinct texts.
2. Prune texts that have too many unique shingles to meet the threshold with any other text.
3. Compute signatures for the rest with improved consistent weighted sampling (ICWS), and split
   them into LSH bands.
4. Verify each text against the representative (most typical text) of each of its buckets. This
   resolves most groups in linear time, regardless of their size.
5. For buckets that still span multiple groups, verify all cross-group pairs in tiles, so that no
   LSH candidate match is lost and bucket sizes are not capped.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

Edge cases: null text is treated as empty. A text shorter than the shingle size forms a single
shingle, and a text without words is grouped only with exact duplicates. Grouping depends only on
the text and ids are just labels, so null and duplicate ids are supported; null ids sort last.
Empty input produces empty output.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapledger.llm.arrays import ranges, hash_uint64, segment_sums
from lapledger.llm.components import connected_components, local_connected_components
from lapledger.llm.shingle_weights import (
    WeightedShingles,
    map_weighted_shingles,
    unpack_arrays,
)
from lapledger.llm.tables import (
    fingerprint,
    temp_column_name,
    materialize_to_scratch,
    text_or_empty,
)
from lapledger.llm.tiles import assign_blocks, compare_tiles
from lapledger.llm.weighted_minhash import (
    compute_band_keys,
    compute_minhash_signature,
    weighted_intersections,
)
from lapledger.operators.joins import lookup
from lapledger.runtime.scratch import materialize, scratch_scope

_SKETCH_SCHEMA = (
    "text_no long, length long, ceiling float, typicality double, load long, buckets array<long>,"
    " elements binary, weights binary"
)
_LINK_SCHEMA = "text_no long, linked_to long"
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and partitioning settings for near-duplicate detection.

    With 25 bands of 5 samples, the LSH false negative rate is 1 in 20,000 at a similarity of 0.8
    and 1 in two million at 0.85. It is higher for pairs with different IDF ceilings, because each
    text is sketched with its own ceiling. Each block of a tile holds about ``block_shingles``
    shingles and at most about ``block_texts`` texts.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    samples_per_band: int = 5
    shard_bytes: int = 6 << 20
    block_shingles: int = 400_000
    block_texts: int = 1000


def group_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``group_id`` (the group's smallest id) and ``kept`` (whether the two match)."""
    fingerprints = docs.select(
        "doc_id", fingerprint(text_or_empty()).alias("fingerprint")
    )
    grouped = lookup(fingerprints, _group_distinct_texts(docs, config), ["fingerprint"])
    return grouped.select(
        "doc_id",
        "group_id",
        F.col("doc_id").eqNullSafe(F.col("group_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per group, keeping a row with the smallest id."""
    key_col = temp_column_name()
    canonical_key_col = temp_column_name()

    def build_join_key(text_fingerprint: Column, id_col: str) -> Column:
        return F.struct(text_fingerprint.alias("text"), F.col(id_col).alias("id"))

    groups = _group_distinct_texts(docs, config)
    canonical_keys = groups.where("leads").select(
        build_join_key(F.col("fingerprint"), "group_id").alias(canonical_key_col)
    )
    keyed = docs.withColumn(
        key_col, build_join_key(fingerprint(text_or_empty()), "doc_id")
    ).dropDuplicates([key_col])
    return keyed.join(
        canonical_keys, F.col(key_col) == F.col(canonical_key_col), "left_semi"
    ).drop(key_col)


def _group_distinct_texts(docs: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Return each distinct text's ``fingerprint``, ``group_id`` and ``leads`` (whether it is the canonical text)."""
    text = F.col("text")
    with scratch_scope() as scope:
        distinct_texts = docs.groupBy(text_or_empty().alias("text")).agg(
            F.min("doc_id").alias("doc_id")
        )
        metadata_columns = {
            "text_no": F.monotonically_increasing_id(),
            "fingerprint": fingerprint(text),
            "size": F.octet_length(text),
        }
        texts = materialize_to_scratch(
            distinct_texts.withColumns(metadata_columns)
        ).rows
        arrow_schema = to_arrow_schema(StructType.fromDDL(_SKETCH_SCHEMA))
        sketches = map_weighted_shingles(
            texts.select("text_no", "size", text),
            config.shingle_words,
            config.shard_bytes,
            lambda batch: pa.Table.from_pylist(
                _build_sketches(batch, config), arrow_schema
            ),
            _SKETCH_SCHEMA,
        )
        labelled = _with_component(
            texts.drop("text", "size"),
            _find_components(materialize_to_scratch(sketches).rows, config),
        )
        canonical = F.min(F.struct(F.isnull("doc_id"), "doc_id", "fingerprint")).alias(
            "first"
        )
        return scope.keep(
            lookup(
                labelled, labelled.groupBy("component").agg(canonical), ["component"]
            ).select(
                "fingerprint",
                F.col("first.doc_id").alias("group_id"),
                (F.col("first.fingerprint") == F.col("fingerprint")).alias("leads"),
            )
        )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup(
        df, components.withColumnRenamed("node", "text_no"), ["text_no"], "left"
    )
    return joined.withColumn("component", F.coalesce("component", "text_no"))


def _find_components(sketches: DataFrame, config: NearDedupConfig) -> DataFrame:
    text_no = F.col("text_no")
    component = F.col("component")
    blocking_key = F.col("arena")

    def find_verified_edges(candidates: DataFrame, is_settled: Column) -> DataFrame:
        """Verify pairs from buckets that span multiple components, grouped by their representative's component."""
        memberships = candidates.select(
            text_no,
            component,
            "typicality",
            "load",
            F.explode("buckets").alias("bucket"),
        )
        bucket_stats = memberships.groupBy("bucket").agg(
            F.max_by(component, F.struct("typicality", text_no)).alias("arena"),
            (F.min(component) < F.max(component)).alias("undecided"),
        )
        unresolved = lookup(memberships, bucket_stats.where("undecided"), ["bucket"])
        members = unresolved.select(
            blocking_key, text_no, "load", is_settled.alias("settled")
        )
        blocked = assign_blocks(
            materialize(members.distinct()), ["arena"], "text_no", config.block_shingles
        )
        enriched = lookup(
            blocked,
            sketches.select(text_no, "length", "ceiling", "elements", "weights"),
            ["text_no"],
        )
        return materialize_to_scratch(
            compare_tiles(
                enriched,
                ["arena"],
                lambda *tile_args: _verify_candidate_pairs(
                    *tile_args, config.threshold
                ),
                _LINK_SCHEMA,
            )
        ).rows

    initial_components = connected_components(
        find_verified_edges(
            sketches.withColumn("component", text_no),
            is_settled=text_no != blocking_key,
        )
    )
    remaining_edges = find_verified_edges(
        _with_component(sketches, initial_components),
        is_settled=component == blocking_key,
    )
    return (
        initial_components
        if remaining_edges.isEmpty()
        else connected_components(initial_components.union(remaining_edges))
    )


def _build_sketches(batch: WeightedShingles, config: NearDedupConfig) -> list[dict]:
    """Build a sketch row for each text that could meet the similarity threshold.

    Only shingles shared with other texts can contribute to an intersection, so only those are kept
    for verification. Each occurrence of a shingle becomes a distinct element, which reduces the sum
    of minimum weights to a plain weighted set intersection.
    """
    lengths = segment_sums(batch.tf, batch.edges)
    shared_counts = segment_sums(batch.tf * batch.is_shared, batch.edges)
    rows = []
    for text_idx in np.flatnonzero(
        (lengths > 0)
        & (shared_counts >= (config.threshold - _ROUNDING_MARGIN) * lengths)
    ):
        segment = slice(batch.edges[text_idx], batch.edges[text_idx + 1])
        idf = np.sort(np.repeat(batch.idf[segment], batch.tf[segment])).astype(
            np.float64
        )
        ceiling = _compute_idf_ceiling(idf, config.threshold)
        weights = batch.tf[segment] * np.minimum(batch.idf[segment] / ceiling, 1)
        signature = compute_minhash_signature(
            batch.shingles[segment], weights, config.bands * config.samples_per_band
        )
        shared_tf = batch.tf[segment] * batch.is_shared[segment]
        elements = np.repeat(batch.shingles[segment], shared_tf) + hash_uint64(
            ranges(0, shared_tf).view(np.uint64)
        )
        rows.append(
            {
                "text_no": batch.rows["text_no"][text_idx].as_py(),
                "length": len(idf),
                "ceiling": ceiling,
                "typicality": 1 / idf.mean(),
                "load": max(len(elements), config.block_shingles // config.block_texts),
                "buckets": compute_band_keys(signature, config.bands),
                "elements": elements.tobytes(),
                "weights": np.repeat(batch.idf[segment], shared_tf).tobytes(),
            }
        )
    return rows


def _compute_idf_ceiling(sorted_idf: np.ndarray, threshold: float) -> np.float32:
    """Average the upper half of the ascending IDFs, after trimming the top ``1 - threshold`` as possible edits."""
    num_unedited = max(1, math.ceil(threshold * len(sorted_idf)))
    return np.float32(sorted_idf[num_unedited // 2 : num_unedited].mean())


def _verify_candidate_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, threshold: float
) -> pa.Table:
    """Return a tile's matching pairs, reduced to at most one edge per text while preserving connectivity."""
    if not len(left) or not len(right):
        return pa.table(
            {"text_no": tile["text_no"][:0], "linked_to": tile["text_no"][:0]}
        )
    elements, sizes = unpack_arrays(tile["elements"], np.uint64)
    idf = unpack_arrays(tile["weights"], np.float32)[0]
    lengths = tile["length"]
    ceilings = tile["ceiling"].to_numpy()
    idf_by_text = np.split(idf.astype(np.float64), np.cumsum(sizes)[:-1])

    def sum_capped_weights(text_idx: int, other_indices: np.ndarray) -> np.ndarray:
        """Return a text's total weight under each pair's ceiling. Unique shingles are never below a ceiling."""
        sorted_idf = np.sort(idf_by_text[text_idx])
        pair_ceilings = np.minimum(ceilings[text_idx], ceilings[other_indices])
        num_uncapped = np.searchsorted(sorted_idf, pair_ceilings)
        return (
            np.append(0, sorted_idf.cumsum())[num_uncapped]
            + (lengths[text_idx].as_py() - num_uncapped) * pair_ceilings
        )

    intersection = weighted_intersections(
        elements, np.minimum(idf, np.repeat(ceilings, sizes)), sizes, left, right
    )
    total_weight = (
        np.array([sum_capped_weights(idx, right) for idx in left])
        + np.array([sum_capped_weights(idx, left) for idx in right]).T
    )
    similarity = intersection / (total_weight - intersection)
    i, j = np.nonzero(
        (similarity >= threshold - _ROUNDING_MARGIN) & (left[:, None] < right)
    )
    text_ids, node_indices = np.unique(tile["text_no"].to_numpy(), return_inverse=True)
    linked_to = text_ids[
        local_connected_components(
            node_indices[left[i]], node_indices[right[j]], len(text_ids)
        )
    ]
    return pa.table({"text_no": text_ids, "linked_to": linked_to}).filter(
        text_ids != linked_to
    )
