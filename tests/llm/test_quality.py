import zlib

import numpy as np
import pytest

from lapledger.llm import queries
from lapledger.llm.pu_learning import estimate_prior, fit_non_negative_pu
from lapledger.llm.quality import train_quality_model, sample_trusted_documents
from tests.llm.made_up import (
    create_documents_df,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_rows, get_query_plan, get_sample_dir, table


def test_estimates_class_prior_from_score_bins_without_negatives():
    positive_counts = np.array([500, 300, 200, 0])
    negative_counts = np.array([0, 0, 300, 700])
    assert estimate_prior(
        10 * positive_counts, 7 * positive_counts + 3 * negative_counts
    ) == pytest.approx(0.7)


def test_non_negative_risk_constraint_limits_overfitting():
    positives, unlabelled = np.random.default_rng(0).standard_normal((2, 30, 200))
    weights = fit_non_negative_pu(positives, unlabelled, 0.8, np.zeros(200))
    assert (
        np.logaddexp(0, unlabelled @ weights).mean()
        - 0.8 * np.logaddexp(0, positives @ weights).mean()
        > -0.05
    )


def test_pu_model_estimates_prior_and_filters_low_quality_documents(spark):
    # Simulate low-quality documents by corrupting synthetic text.
    corruption_fns = [
        lambda text: text.replace(" ", "### "),
        str.upper,
        lambda text: f"{text[:9]} " * 40,
    ]
    texts = [
        (
            random_text(seed, 120)
            if seed % 10 < 7
            else corruption_fns[seed % 10 - 7](random_text(seed, 120))
        )
        for seed in range(1500)
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*texts, None, "", random_text(1, 40_000)])
    )
    trusted_df = sample_trusted_documents(
        docs_df, docs_df.filter("doc_id % 10 < 7 AND doc_id < 1500"), sample_rows=400
    )
    assert trusted_df.count() == 400
    model = train_quality_model(trusted_df, docs_df, sample_rows=1000)
    assert model.prior == pytest.approx(0.7, abs=0.07)
    filtered_df = model.drop_rejected(docs_df, 0.3)
    assert filtered_df.columns == docs_df.columns and "Exchange" not in get_query_plan(
        filtered_df
    )
    assert {row.doc_id for row in filtered_df.collect()} == {
        seed for seed in range(1500) if seed % 10 < 7
    } | {1502}


def test_non_blank_texts_score_one_half_without_positive_examples(spark):
    docs_df = table(
        spark,
        "doc_id long, text string",
        (1, "a b"),
        (1, "a b"),
        (None, "c"),
        (2, None),
        (3, " "),
    )
    scores_df = docs_df.select(
        train_quality_model(docs_df.limit(0), docs_df).score("text")
    )
    assert_rows(scores_df, [(0.5,)] * 3 + [(0.0,)] * 2)


def test_query_is_accurate_on_held_out_documents_without_label_leakage(spark, tmp_path):
    sample_dir = get_sample_dir("sf0.01")
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_sample_rows(sample_dir, "labels")
        if row["quality"] is not None
    }
    scored_rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    assert all(
        row.predicted == (row.score >= 0.3) and 0 <= row.score <= 1
        for row in scored_rows
    )
    held_out_predictions = {
        row.doc_id: row.predicted
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    }
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for doc_id, predicted in held_out_predictions.items()
                    if labels[doc_id] == label
                ]
            )
            >= 0.9
        )

    docs = read_sample_rows(sample_dir, "documents")
    flipped_labels_dir = write_tables(
        tmp_path,
        documents={name: [row[name] for row in docs] for name in ("doc_id", "text")},
        labels={
            "doc_id": list(labels),
            "quality": [
                label ^ (doc_id in held_out_predictions)
                for doc_id, label in labels.items()
            ],
        },
    )
    assert_rows(queries.quality_scores(spark, flipped_labels_dir), scored_rows)
