"""Pipeline that converts raw documents into training-ready token files.

Each stage takes the session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. The first stage drops null and empty texts, and the second drops
duplicate rows. Extra columns pass through until the last stage. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapledger.llm.decontamination import drop_contaminated
from lapledger.llm.mixing import mix
from lapledger.llm.near_dedup import drop_near_duplicates
from lapledger.llm.queries import (
    MIXTURE_CONFIG,
    QUALITY_THRESHOLD,
    export_tokens,
    train_quality_from_labels,
    read_table,
)
from lapledger.llm.tables import materialize_to_scratch
from lapledger.runtime.scratch import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the trusted documents and drop the documents it rejects."""
    return train_quality_from_labels(
        docs, read_table(spark, sf_dir, "labels")
    ).drop_rejected(docs, QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    return mix(docs, MIXTURE_CONFIG)


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Tokenize the documents, write the token files, and return a listing read back from them."""
    return export_tokens(docs, output)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("tokens", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing the intermediate results as Parquet.

    Token files are written to ``output``, or to shared scratch storage if it is not set.
    """
    *filter_stages, (_, export_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    previous = None
    with scratch_scope():
        for _, stage in filter_stages:
            materialized = materialize_to_scratch(stage(spark, docs, sf_dir))
            if previous:
                previous.discard()
            docs, previous = materialized.rows, materialized
        return export_stage(spark, docs, sf_dir, output)
