import math
import random
import re
import statistics
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from lapledger.llm import queries
from lapledger.llm.arrays import hash_uint64
from lapledger.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from lapledger.llm.weighted_minhash import compute_minhash_signature
from tests.llm.made_up import (
    create_documents_df,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
    random_words,
)
from tests.llm.test_components import brute_force_components
from tests.support import assert_rows, get_sample_dir, table


def brute_force_near_dedup(texts):
    min_id_by_text = {text: doc_id for doc_id, text in reversed(list(enumerate(texts)))}
    tf = {}
    for text, doc_id in min_id_by_text.items():
        tokens = re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())
        tf[doc_id] = Counter(
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        )
    doc_freq = Counter(shingle for counts in tf.values() for shingle in counts)

    def idf(shingle):
        return 1 + math.log((1 + len(tf)) / (1 + doc_freq[shingle]))

    def compute_idf_cap(counts):
        lowest_idfs = sorted(map(idf, counts.elements()))[
            : math.ceil(0.8 * counts.total())
        ]
        return statistics.mean(lowest_idfs[len(lowest_idfs) // 2 :])

    def sum_weights(counts, pair):
        idf_cap = min(compute_idf_cap(tf[pair_doc_id]) for pair_doc_id in pair)
        return sum(
            count * Fraction(min(idf(shingle), idf_cap))
            for shingle, count in counts.items()
        )

    candidate_pairs = (
        (a, b) for a, b in combinations(tf, 2) if not tf[a].keys().isdisjoint(tf[b])
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 5 * sum_weights(tf[a] & tf[b], (a, b))
        >= 4 * sum_weights(tf[a] | tf[b], (a, b))
    ]
    components = brute_force_components(tf, edges)
    return [
        (
            doc_id,
            components[min_id_by_text[text]],
            doc_id == components[min_id_by_text[text]],
        )
        for doc_id, text in enumerate(texts)
    ]


def test_minhash_collision_rate_approximates_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    hashes = hash_uint64(np.arange(1, 701, dtype=np.uint64))
    weights_a = rng.uniform(1, 12, 700)
    weights_b = weights_a * rng.choice([1, 1, 1, 2], 700)
    similarity = np.minimum(weights_a, weights_b)[50:650].sum() / (
        weights_a[:50].sum() + weights_b[50:].sum()
    )
    collisions = compute_minhash_signature(
        hashes[:650], weights_a[:650], 8000
    ) == compute_minhash_signature(hashes[50:], weights_b[50:], 8000)
    assert collisions.mean() == pytest.approx(similarity, abs=0.02)
    assert collisions.reshape(-1, 2).all(axis=1).mean() == pytest.approx(
        similarity**2, abs=0.03
    )


@pytest.mark.usefixtures("many_partitions")
def test_clusters_near_threshold_match_brute_force_with_small_shards_and_blocks(spark):
    rng = random.Random(4)
    texts = [random_text(seed, 80) for seed in range(100, 130)]
    for _ in range(90):
        edited_words = random_words(1, 150)
        for position in rng.sample(range(0, 150, 15), rng.randint(0, 4)):
            edited_words[position] = rng.choice(["x", "y"])
        texts.append(" ".join(edited_words))
    source_words = random_words(2, 400)
    texts += [
        " ".join(source_words[start : start + 150]) for start in range(0, 120, 10)
    ]
    texts += [
        f"{random_text(3, 120)} {random_text(seed, 30)}" for seed in range(200, 215)
    ]
    texts += ["ha " * 100, "ha " * 110, "ha " * 300, *[texts[0]] * 20]
    rng.shuffle(texts)
    expected = brute_force_near_dedup(texts)
    assert 40 < sum(is_canonical for *_, is_canonical in expected) < len(texts) - 60
    config = NearDedupConfig(shard_bytes=20_000, block_shingles=2000)
    assert_rows(
        group_near_duplicates(create_documents_df(spark, texts), config), expected
    )


@pytest.mark.parametrize("copies", [3, 300])
def test_near_duplicates_form_one_cluster_regardless_of_count(spark, copies):
    texts = [" ".join(random_words(7, 150))]
    for i in range(copies):
        edited_words = random_words(7, 150)
        edited_words[5 + i % 60], edited_words[80 + i % 59] = f"first{i}", f"second{i}"
        texts.append(" ".join(edited_words))
    unrelated_texts = [random_text(seed, 80) for seed in range(100, 130)]
    expected = [
        (doc_id, doc_id if doc_id > copies else 0, not 0 < doc_id <= copies)
        for doc_id in range(len(texts + unrelated_texts))
    ]
    assert_rows(
        group_near_duplicates(create_documents_df(spark, texts + unrelated_texts)),
        expected,
    )


def test_downweights_footer_shared_by_unrelated_documents(spark):
    texts = [
        random_text(100, 100),
        *(f"{random_text(seed, 100)} {random_text(8, 45)}" for seed in range(100, 160)),
    ]
    expected = [
        (doc_id, 0 if doc_id == 1 else doc_id, doc_id != 1)
        for doc_id in range(len(texts))
    ]
    assert_rows(group_near_duplicates(create_documents_df(spark, texts)), expected)


def test_keeps_one_row_per_edge_case_cluster_and_preserves_columns(spark):
    long_text = random_text(5, 50_000)
    canonical_rows = [
        (1, "two words"),
        (3, "words two"),
        (4, "?!"),
        (5, "..."),
        (7, long_text),
        (9, ""),
        (1, "other"),
        (None, "lone"),
    ]
    duplicate_rows = [
        (1, "two words"),
        (2, "Two, words!"),
        (None, "words two"),
        (6, "?!"),
        (8, f"{long_text} end"),
        (10, None),
    ]
    docs_df, expected_df = (
        table(spark, "doc_id long, text string", *rows)
        for rows in (duplicate_rows + canonical_rows, canonical_rows)
    )
    assert_rows(
        drop_near_duplicates(with_conflicting_columns(docs_df)),
        with_conflicting_columns(expected_df).collect(),
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark):
    sample_dir = get_sample_dir("sf0.001")
    rows = sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    expected = brute_force_near_dedup([row["text"] or "" for row in rows])
    doc_ids = [row["doc_id"] for row in rows]
    assert_rows(
        queries.near_duplicates(spark, sample_dir),
        [
            (doc_ids[idx], doc_ids[canonical_idx], is_canonical)
            for idx, canonical_idx, is_canonical in expected
        ],
    )
