"""Deduplicate rows by embedding cosine similarity, keeping one representative per group.

Spherical k-means partitions the space into cells. Each vector is assigned to its primary (nearest)
cell and a few neighbouring ones, and vectors in a cell are compared by blocked matrix multiplication
in double precision. A pair that shares several cells is counted only once. Vectors within half the
threshold angle of their centroid all match by the triangle inequality, so they are counted without
being compared, which keeps the cost linear for very large duplicate groups.

Edge cases: a vector that is null, empty or zero, or that contains a null or non-finite component,
matches nothing. Vectors of different dimensions never match. Rows that share an id count once, using
their maximum vector; rows with a null id collapse into one row that is kept and has no matches.
Empty input returns an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.llm.arrays import iter_batch_slices, ranges
from lapledger.llm.cells import (
    NO_CELL,
    TRIAL_PAIRS,
    fit_centroids,
    find_nearest_cells,
    tune_probe_count,
    has_common_cell,
    l2_normalize,
)
from lapledger.llm.components import connected_components, local_connected_components
from lapledger.llm.tables import bounded_sample, materialize_to_scratch
from lapledger.llm.tiles import assign_blocks, compare_tiles
from lapledger.operators.joins import lookup
from lapledger.runtime.scratch import materialize, scratch_scope

_CELL_KEY = ["cell", "width"]
_LINK_SCHEMA = "vec_id long, links long, linked_to long"
_VALUES_PER_BATCH = 1 << 21
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class EmbeddingDedupConfig:
    """Settings for the near-duplicate search.

    Vectors match when their cosine similarity is at least ``threshold``. About ``2 * sqrt(rows)``
    centroids are fitted on a sample of at most ``sample_numbers`` vector components, which also
    bounds the size of the centroid broadcast. Each vector probes enough cells to achieve ``recall``
    on pairs exactly at the threshold; recall is higher for closer pairs. The probe count is tuned
    on a held-out sample no larger than the training sample. With a ``recall`` of 1, each vector
    probes every cell that could yield a match: none are missed, but the cost is at least quadratic
    in the number of rows.
    """

    threshold: float = 0.9
    recall: float = 0.99
    sample_numbers: int = 1 << 23
    sample_rows_per_cell: int = 40
    block_rows: int = 1024


def group_similar_embeddings(
    embeddings_df: DataFrame, config: EmbeddingDedupConfig = EmbeddingDedupConfig()
) -> DataFrame:
    """Group near duplicates by ``embedding`` and return one row per ``vec_id``.

    ``n_links`` counts the other vectors matched directly, ``component_id`` is the smallest id in
    the connected component, and ``kept`` marks that representative.
    """
    vec_id = F.col("vec_id")
    vector = F.col("embedding")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    with scratch_scope() as scope:
        deduplicated_df = embeddings_df.groupBy(
            vec_id.cast("long").alias("vec_id")
        ).agg(F.max(vector).alias("embedding"))
        vectors_df = materialize_to_scratch(
            deduplicated_df.withColumn(
                "width", F.when(is_valid & vec_id.isNotNull(), F.size(vector))
            )
        ).rows
        links_df = _links(vectors_df.filter(F.col("width").isNotNull()), config)
        link_counts_df = links_df.groupBy("vec_id").agg(F.sum("links").alias("links"))
        components_df = connected_components(
            links_df.select("vec_id", "linked_to")
        ).withColumnRenamed("node", "vec_id")
        joined_df = (
            vectors_df.select("vec_id")
            .join(link_counts_df, "vec_id", "left")
            .join(components_df, "vec_id", "left")
        )
        return scope.keep(
            joined_df.select(
                vec_id,
                F.zeroifnull("links").alias("n_links"),
                F.coalesce("component", vec_id).alias("component_id"),
                F.isnull("component").alias("kept"),
            )
        )


def drop_similar_embeddings(
    embeddings_df: DataFrame, config: EmbeddingDedupConfig = EmbeddingDedupConfig()
) -> DataFrame:
    """Return the rows of ``embeddings_df`` whose id is the representative of its group."""
    duplicates_df = group_similar_embeddings(embeddings_df, config).filter(
        ~F.col("kept")
    )
    return embeddings_df.join(
        duplicates_df.select("vec_id"), "vec_id", "left_anti"
    ).select(embeddings_df["*"])


def _links(vectors_df: DataFrame, config: EmbeddingDedupConfig) -> DataFrame:
    """Return each vector's partial match counts (``links``) and the edges connecting it to its group (``linked_to``)."""
    num_rows, dim = vectors_df.agg(F.count("*"), F.max("width")).first()
    if not num_rows:
        return vectors_df.sparkSession.createDataFrame([], _LINK_SCHEMA)
    assigned_df = materialize_to_scratch(
        _with_cells(vectors_df, num_rows, dim, config)
    ).rows

    members_df = assigned_df.select(
        "*", F.posexplode("cells").alias("choice", "cell")
    ).filter(F.col("cell") != NO_CELL)
    members_df = members_df.withColumns(
        {"settled": F.col("central") & (F.col("choice") == 0), "load": F.lit(1)}
    )
    blocked_df = assign_blocks(
        members_df.drop("central", "choice"), _CELL_KEY, "vec_id", config.block_rows
    )
    tile_links_df = compare_tiles(
        blocked_df,
        _CELL_KEY,
        lambda *tile_args: _find_similar_pairs(*tile_args, config.threshold),
        _LINK_SCHEMA,
    )

    central_df = members_df.filter("settled").select("vec_id", *_CELL_KEY)
    cliques_df = central_df.groupBy(*_CELL_KEY).agg(
        (F.count("*") - 1).alias("links"), F.min("vec_id").alias("linked_to")
    )
    return materialize_to_scratch(
        tile_links_df.unionByName(
            lookup(central_df, materialize(cliques_df), _CELL_KEY).drop(*_CELL_KEY)
        )
    ).rows


def _fit_index(
    vectors_df: DataFrame, num_rows: int, dim: int, config: EmbeddingDedupConfig
) -> tuple[np.ndarray, int]:
    """Return centroids fitted on a sample and the probe count tuned on held-out rows."""
    num_cells = math.ceil(2 * math.sqrt(num_rows))
    train_size = max(
        1, min(num_cells * config.sample_rows_per_cell, config.sample_numbers // dim)
    )
    held_out_size = min(TRIAL_PAIRS, train_size)
    sample = bounded_sample(
        vectors_df, ["vec_id"], train_size + held_out_size, "embedding"
    ).toArrow()["embedding"]
    # Keep the same train/held-out ratio when there are too few rows to fill both sets.
    split_index = math.ceil(len(sample) * train_size / (train_size + held_out_size))
    train, held_out = (
        l2_normalize(_to_scaled_matrix(split.combine_chunks(), dim))
        for split in (sample[:split_index], sample[split_index:])
    )
    centroids = fit_centroids(
        train, min(num_cells, math.ceil(len(train) / 8)), config.threshold
    )
    return centroids, tune_probe_count(
        held_out, centroids, config.threshold, config.recall
    )


def _with_cells(
    vectors_df: DataFrame, num_rows: int, dim: int, config: EmbeddingDedupConfig
) -> DataFrame:
    """Fit the index, then add ``cells`` and ``central`` (within half the threshold angle of the nearest centroid)."""
    centroids, num_probes = _fit_index(vectors_df, num_rows, dim, config)
    broadcast_centroids = vectors_df.sparkSession.sparkContext.broadcast(centroids)
    half_angle_cosine = math.sqrt((1 + config.threshold) / 2) + _ROUNDING_MARGIN

    def assign_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_batch_slices(
                np.full(len(batch), dim + num_probes), _VALUES_PER_BATCH
            ):
                points = l2_normalize(_to_scaled_matrix(batch[row_slice], dim))
                nearest_cells = find_nearest_cells(
                    points, broadcast_centroids.value, num_probes, config.threshold
                ).astype(np.int32)
                is_central = (
                    points * broadcast_centroids.value[nearest_cells[:, 0]]
                ).sum(axis=1) >= half_angle_cosine
                cell_lists = pa.ListArray.from_arrays(
                    np.arange(len(points) + 1, dtype=np.int32) * num_probes,
                    nearest_cells.ravel(),
                )
                yield pa.StructArray.from_arrays(
                    [cell_lists, is_central], ["cells", "central"]
                )

    assign_cells_udf = F.arrow_udf(
        assign_cells, "struct<cells array<int>, central boolean>"
    ).asNondeterministic()
    return vectors_df.withColumn("place", assign_cells_udf("embedding")).select(
        *vectors_df.columns, "place.*"
    )


def _to_scaled_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix, scaling each row by a power of two so squares cannot overflow."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim))
    matrix.ravel()[ranges(np.arange(len(vectors)) * dim, lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _find_similar_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, threshold: float
) -> pa.Table:
    """Find matches in a tile, counting each pair only in its shared primary cell, or else its lowest shared cell."""
    cell = tile["cell"][0].as_py()
    vec_ids = tile["vec_id"].to_numpy()
    matrix = _to_scaled_matrix(
        tile["embedding"].combine_chunks(), tile["width"][0].as_py()
    )
    norms = np.linalg.norm(matrix, axis=1)
    similarities = matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
    i, j = np.nonzero((similarities >= threshold) & (left[:, None] < right))
    src, dst = left[i], right[j]

    cells = pc.list_flatten(tile["cells"]).to_numpy().reshape(len(vec_ids), -1)
    belongs_to_cell = cells[src, 0] == cell
    cross_cell_pairs = np.flatnonzero(cells[src, 0] != cells[dst, 0])
    belongs_to_cell[cross_cell_pairs] = ~has_common_cell(
        cells[src[cross_cell_pairs]], cells[dst[cross_cell_pairs]], below=cell
    )
    src = src[belongs_to_cell]
    dst = dst[belongs_to_cell]

    link_counts = np.bincount(src, minlength=len(vec_ids)) + np.bincount(
        dst, minlength=len(vec_ids)
    )
    sorted_ids, ranks = np.unique(vec_ids, return_inverse=True)
    linked_to = sorted_ids[
        local_connected_components(ranks[src], ranks[dst], len(vec_ids))[ranks]
    ]
    return pa.table(
        {"vec_id": vec_ids, "links": link_counts, "linked_to": linked_to}
    ).filter(link_counts > 0)
