"""All credentials in this module are synthetic test data."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from lapledger.llm import queries
from lapledger.llm.randomness import run_randomness_tests
from lapledger.llm.secret_scan import scan_secrets
from tests.llm.made_up import (
    create_documents_df,
    random_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_rows, get_query_plan, table

BASE62 = string.ascii_letters + string.digits
RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
NON_SECRETS = [
    "AbstractSingletonProxyFactoryBean",
    "internationalization_and_localization",
    "usr/share/documentation/examples",
    "the-quick-brown-fox-jumps-over-the-lazy-dog",
    "Donaudampfschifffahrtsgesellschaft",
    "550e8400-e29b-41d4-a716-446655440000",
    "20240101000000000001",
    string.ascii_letters,
    "xyXY12" * 8,
]


def brute_force_secret_scan(text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [
        sum(span[1] == rule_index for span in spans) for rule_index in range(len(RULES))
    ]
    return (
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def test_secret_rules_match_brute_force_without_python_udfs_or_shuffles(
    spark, tmp_path
):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_key",
        "PassWd",
        "ſecret",
        *'=" x',
        ": ",
        "😀é",
        "AKIA",
        "QW3RTY78",
        "0123abcdef99",
    ]
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(300)]
    texts += [
        None,
        "",
        "token=short token=longer",
        "token=token=abc",
        "é token = 'abcdef' " * 3000,
        "f" * 100_000,
    ]
    folder = write_tables(
        tmp_path, documents={"doc_id": range(len(texts)), "text": texts}
    )
    findings_df = queries.secret_findings(spark, folder)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_query_plan(findings_df))
    assert_rows(
        findings_df.drop("spans"),
        [(doc_id, *brute_force_secret_scan(text)) for doc_id, text in enumerate(texts)],
    )


def test_detects_random_tokens_in_every_encoding_and_ignores_non_secrets(spark):
    rng = random.Random(2)
    alphabets = [
        BASE62,
        BASE62 + "+/",
        BASE62 + "-_",
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(40, 64)))
        for alphabet in alphabets
        for _ in range(40)
    ]
    rows = sorted(
        scan_secrets(
            create_documents_df(
                spark,
                [f"é {token} {random_text(1, 20)}" for token in keys + NON_SECRETS],
            )
        ).collect()
    )
    is_detected = [
        [span.value for span in row.spans] == [key] and row.spans[0].start == 2
        for row, key in zip(rows, keys)
    ]
    assert sum(is_detected) >= 0.95 * len(keys)
    assert not any(row.spans for row in rows[len(keys) :])


def test_p_values_of_random_tokens_are_approximately_uniform(spark):
    rng = random.Random(3)
    tokens_df = table(
        spark,
        "token string",
        *(("".join(rng.choices("0123456789abcdef", k=120)),) for _ in range(500)),
    )
    results = (
        tokens_df.select(run_randomness_tests(F.col("token")).alias("tests"))
        .select("tests.*")
        .toPandas()
    )
    assert set(results.encoding) == {"hex"}
    for column in ("p_uniform", "p_runs", "p_serial"):
        assert (results[column] < 0.1).mean() == pytest.approx(0.1, abs=0.05)


def test_borderline_token_detection_depends_on_tokens_of_same_length(spark):
    borderline_token = "qzkcwjxvbaktmfyjsdcu"
    different_length_df = scan_secrets(
        create_documents_df(
            spark, [borderline_token, *["antidisestablishmentarianismandmore"] * 200]
        )
    )
    same_length_df = scan_secrets(
        create_documents_df(spark, [borderline_token, *["internationalization"] * 200])
    )
    assert [
        df.where(F.size("spans") > 0).count()
        for df in (different_length_df, same_length_df)
    ] == [1, 0]


def test_redaction_merges_overlapping_spans_and_preserves_edge_case_rows(spark):
    secret_text = "😀 token='0a1b2c3d4e5f60718293a4b5c6d7e8f9' é"
    docs_df = table(
        spark,
        "doc_id long, text string",
        (1, secret_text),
        (1, secret_text),
        (None, "plain"),
        (2, None),
    )
    redacted_df = scan_secrets(with_conflicting_columns(docs_df)).select(
        "doc_id", "redacted"
    )
    assert_rows(
        redacted_df,
        [(1, "😀 [assign]' é"), (1, "😀 [assign]' é"), (None, "plain"), (2, "")],
    )
    assert scan_secrets(docs_df.limit(0)).collect() == []
