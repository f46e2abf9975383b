"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.llm.counted_model import score_texts
from lapledger.llm.decontamination import build_contamination_report
from lapledger.llm.embedding_dedup import group_similar_embeddings
from lapledger.llm.main_text import extract_articles
from lapledger.llm.mixing import MixtureConfig, build_mixture_report, cyclic_weights
from lapledger.llm.near_dedup import group_near_duplicates
from lapledger.llm.ppm import PpmModel
from lapledger.llm.quality import (
    QualityModel,
    train_quality_model,
    sample_trusted_documents,
)
from lapledger.llm.sanitizing import IDENTIFIER_KINDS, sanitize
from lapledger.llm.secret_scan import RULE_KINDS, scan_secrets
from lapledger.llm.spans import format_spans
from lapledger.llm.tables import text_or_empty
from lapledger.llm.token_files import TokenFormat, write_tokens
from lapledger.llm.unigram import UnigramModel
from lapledger.runtime.scratch import new_scratch_path, scratch_scope

QUALITY_THRESHOLD = 0.3
QUALITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
MIXTURE_CONFIG = MixtureConfig(cyclic_weights([5, 2, 1]), budget=1.0, max_epochs=3)
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` cast to string is divisible by ``num_folds``; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(0)


def train_quality_from_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a quality model on the training split. Documents labelled 1 are positives; other labels are ignored."""
    train_docs = docs.select("doc_id", "text").filter(~is_held_out(QUALITY_FOLDS))
    return train_quality_model(
        sample_trusted_documents(train_docs, labels.filter(F.col("quality") == 1)),
        train_docs,
    )


def export_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read them back to report each document's location, length and checksum.

    ``output`` defaults to a path in shared scratch storage, and ``tokenizer_dir`` defaults to the
    ``TOKENIZER_DIR`` environment variable.
    """
    token_format = TokenFormat(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    return (
        write_tokens(
            docs, output or new_scratch_path(docs.sparkSession, "tokens"), token_format
        )
        .read()
        .drop("ids")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall in a 13-gram shared with a benchmark item, and which items match."""
    report = build_contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's matches at cosine similarity >= 0.9, its group and whether it is the representative."""
    return group_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts by rule and all detected spans, including entropy-based matches."""
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", *_span_summary(RULE_KINDS)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group (weighted Jaccard similarity >= 0.8 on five-word shingles)."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, holding out 20% of documents from training."""
    docs = read_table(spark, data_dir, "documents")
    score = train_quality_from_labels(
        docs, read_table(spark, data_dir, "labels")
    ).score(text_or_empty())
    scored = docs.select(
        "doc_id", is_held_out(QUALITY_FOLDS).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count, using cyclic source weights 5, 2, 1 and at most three epochs."""
    report = build_mixture_report(
        read_table(spark, data_dir, "documents"), MIXTURE_CONFIG
    )
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def token_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tokenize all documents into seekable token files and return per-document metadata read back from them."""
    return export_tokens(read_table(spark, data_dir, "documents"), output)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, all spans including sensitive terms, and the sanitised text."""
    sanitized = sanitize(read_table(spark, data_dir, "documents"))
    return sanitized.select(
        "doc_id", *_span_summary(IDENTIFIER_KINDS), F.col("sanitized").alias("text")
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and add its character count."""
    articles = extract_articles(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a byte-level PPM model and a word unigram model.

    Both models are trained on the 90% of documents that are not held out.
    """
    docs = read_table(spark, data_dir, "documents")
    train_docs = docs.filter(~is_held_out(LANGUAGE_MODEL_FOLDS))
    with scratch_scope() as scope:
        unigram_model = UnigramModel(train_docs)
        scored = score_texts(
            docs, {"words": unigram_model, "bytes": PpmModel(train_docs)}
        )
        return scope.keep(
            scored.select(
                "doc_id",
                is_held_out(LANGUAGE_MODEL_FOLDS).alias("held_out"),
                F.col("words.keys").alias("n_tokens"),
                F.col("words.known").cast("long").alias("n_known"),
                F.lit(unigram_model.tokens).cast("long").alias("train_tokens"),
                F.col("words.log10_p").alias("base_score"),
                F.col("bytes.log10_p").alias("score"),
                (
                    -F.col("bytes.log10_p") / F.log10(F.lit(2)) / F.col("bytes.keys")
                ).alias("bits_per_byte"),
            )
        )


def _span_summary(kinds: Sequence[str]) -> list[Column]:
    """Build columns with the span count for each of ``kinds``, a SHA-256 of those spans, and all spans formatted."""

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    return [
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    ]
