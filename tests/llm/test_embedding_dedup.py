import math

import numpy as np
import pytest

from lapledger.llm import queries
from lapledger.llm.cells import l2_normalize
from lapledger.llm.embedding_dedup import (
    EmbeddingDedupConfig,
    drop_similar_embeddings,
    group_similar_embeddings,
)
from tests.llm.made_up import with_conflicting_columns, write_tables
from tests.llm.test_components import brute_force_components
from tests.support import assert_rows, table

SCHEMA = "vec_id long, embedding array<double>"


def vectors_with_cosine_similarity(vectors, similarities, rng):
    """Generate unit vectors with exactly the given cosine similarities to ``vectors``."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return (
        vectors * similarities[:, None]
        + orthogonal * np.sqrt(1 - similarities**2)[:, None]
    )


def brute_force_similar_pairs(vectors):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    np.fill_diagonal(adjacency, False)
    return adjacency


def test_query_has_high_recall_and_no_false_positives_near_threshold(spark, tmp_path):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.standard_normal((2000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            vectors_with_cosine_similarity(
                base_vectors, rng.uniform(0.89, 0.91, 2000), rng
            ),
        ]
    ).astype(np.float32)
    ids = range(len(vectors))
    input_dir = write_tables(
        tmp_path, embeddings={"vec_id": ids, "embedding": list(vectors), "label": ids}
    )
    result_pdf = (
        queries.embedding_duplicates(spark, input_dir).toPandas().sort_values("vec_id")
    )
    expected_degrees = brute_force_similar_pairs(vectors.astype(np.float64)).sum(axis=1)
    assert (
        result_pdf.n_links <= expected_degrees
    ).all() and result_pdf.n_links.sum() >= 0.97 * expected_degrees.sum()
    assert (
        result_pdf.component_id
        == np.where(result_pdf.n_links > 0, result_pdf.vec_id % 2000, result_pdf.vec_id)
    ).all()


@pytest.mark.parametrize(
    ("width", "filled", "recall"),
    [(64, 64, 0.99), (768, 768, 0.99), (768, 32, 0.99), (64, 64, 1)],
    ids=["narrow", "wide", "wide in a subspace", "exact"],
)
def test_meets_target_recall_when_table_is_much_larger_than_sample(
    spark, tmp_path, width, filled, recall
):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.standard_normal((4000, filled)))
    basis = np.linalg.qr(rng.standard_normal((width, filled))).Q.T
    vectors = (
        np.vstack(
            [
                base_vectors,
                vectors_with_cosine_similarity(
                    base_vectors, np.full(4000, 0.9001), rng
                ),
            ]
        )
        @ basis
    )
    input_dir = write_tables(
        tmp_path, embeddings={"vec_id": range(len(vectors)), "embedding": list(vectors)}
    )
    config = EmbeddingDedupConfig(recall=recall, sample_numbers=vectors.size // 16)
    result_pdf = (
        group_similar_embeddings(
            spark.read.parquet(f"{input_dir}/embeddings.parquet"), config
        )
        .orderBy("vec_id")
        .toPandas()
    )
    expected_degrees = brute_force_similar_pairs(vectors).sum(axis=1)
    assert (result_pdf.n_links <= expected_degrees).all()
    assert result_pdf.n_links.sum() / expected_degrees.sum() >= recall


@pytest.mark.usefixtures("many_partitions")
def test_large_clusters_have_exact_link_counts_across_blocks(spark):
    rng = np.random.default_rng(2)
    centroids = l2_normalize(rng.standard_normal((150, 24)))
    dense_cluster = vectors_with_cosine_similarity(
        np.tile(centroids[0], (200, 1)), rng.uniform(0.955, 1, 200), rng
    )
    vectors = rng.permutation(
        np.vstack([centroids, dense_cluster, np.tile(centroids[1], (60, 1)) * 7])
    )
    adjacency = brute_force_similar_pairs(vectors)
    components = brute_force_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    result_df = group_similar_embeddings(
        table(spark, SCHEMA, *enumerate(vectors.tolist())),
        EmbeddingDedupConfig(block_rows=32),
    )
    assert_rows(
        result_df,
        [
            (vec_id, int(adjacency[vec_id].sum()), component_id, vec_id == component_id)
            for vec_id, component_id in components.items()
        ],
    )


def test_invalid_vectors_are_singletons_and_grouping_is_transitive(spark):
    chained_rows = [
        (20 + step, [0.0, math.cos(0.4 * step), math.sin(0.4 * step)])
        for step in range(3)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 0.0],
        [1.0, math.nan, 0.0],
        [math.inf, 0.0, 0.0],
    ]
    collinear_rows = [
        (10, [1.0, 0.0, 0.0]),
        (10, [1.0, 0.0, 0.0]),
        (11, [1e200, 0.0, 0.0]),
        (12, [1e-200, 0.0, 0.0]),
    ]
    embeddings_df = table(
        spark,
        SCHEMA,
        *enumerate(invalid_vectors),
        *collinear_rows,
        (13, [1.0, 0.0]),
        (None, [1.0, 0.0, 0.0]),
        *chained_rows,
    )
    assert_rows(
        group_similar_embeddings(with_conflicting_columns(embeddings_df)),
        [(vec_id, 0, vec_id, True) for vec_id in (*range(6), 13, None)]
        + [(10, 2, 10, True), (11, 2, 10, False), (12, 2, 10, False)]
        + [(20, 1, 20, True), (21, 2, 20, False), (22, 1, 20, False)],
    )


def test_keeps_one_row_per_cluster_and_handles_empty_input(spark):
    embeddings_df = table(
        spark,
        f"cell string, {SCHEMA}",
        ("a", 1, [1.0, 0.0]),
        ("b", 2, [2.0, 0.1]),
        ("c", 3, [0.0, 1.0]),
    )
    assert_rows(
        drop_similar_embeddings(embeddings_df),
        [("a", 1, [1.0, 0.0]), ("c", 3, [0.0, 1.0])],
    )
    assert group_similar_embeddings(embeddings_df.limit(0)).count() == 0
