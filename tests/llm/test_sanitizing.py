"""All names, addresses and numbers in this module are synthetic test data."""

import hashlib
import random
import re

import pytest

from lapledger.llm import queries
from lapledger.llm.sanitizing import SanitizationPolicy, sanitize
from tests.llm.made_up import (
    create_documents_df,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_rows, get_query_plan, table

PII_TEXTS = [
    f"Letter {i}: write to Mrs Quenby at pat@mail.example about the garden"
    for i in range(4)
]
CLEAN_TEXTS = [
    f"A quiet letter about the garden, says Mrs {i}; write!" for i in range(60)
]
CORPUS = [*PII_TEXTS, "Quenby is also a village", *CLEAN_TEXTS]


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force_pii_scan(text):
    spans = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in RULES.items()
    ]
    return (
        *map(len, spans),
        hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


def test_pii_scan_matches_brute_force_without_python_udfs_or_shuffles(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"a@_.0 -(",
        "x@y.z",
        "1.",
        "10.0.",
        "25",
        "256.",
        "+1",
        "4242 4242",
        "42" * 8,
        "555",
        "😀é",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts += [None, "", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3.4"]
    texts += ["1 " * 50_000, "a@b" + ".c" * 50_000, "é 1.2.3.4 " * 3000]
    folder = write_tables(
        tmp_path, documents={"doc_id": range(len(texts)), "text": texts}
    )
    expected = [
        (doc_id, *brute_force_pii_scan(text)) for doc_id, text in enumerate(texts)
    ]
    assert all(
        sum(row[column_index] for row in expected[:400]) for column_index in range(1, 5)
    )
    pii_df = queries.personal_data(spark, folder)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_query_plan(pii_df))
    assert_rows(pii_df.drop("spans", "text"), expected)


@pytest.mark.usefixtures("many_partitions")
def test_generalizes_identifying_name_and_preserves_common_words_and_clean_documents(
    spark,
):
    duplicates = ["Zebulon phones +44 20 7946 0000"] * 5
    rows = sorted(
        sanitize(
            with_conflicting_columns(create_documents_df(spark, [*CORPUS, *duplicates]))
        ).collect()
    )
    assert rows[0].sanitized == "Letter 0: write to Mrs qu* at [email] about the garden"
    assert [(span.kind, span.start, span.end) for span in rows[0].spans] == [
        ("email", 33, 49),
        ("term", 23, 29),
    ]
    assert [row.sanitized for row in rows[4:]] == CORPUS[4:] + [
        "Zebulon phones [phone]"
    ] * 5


def test_detects_identifying_name_regardless_of_distance_from_email(spark):
    filler = "a quiet letter about the garden " * 100
    pii_texts = [f"Quenby, {i}: {filler}pat@mail.example" for i in (0, 1, 1, 1)]
    rows = sorted(
        sanitize(create_documents_df(spark, [*pii_texts, *CORPUS[4:]])).collect()
    )
    assert [row.sanitized for row in rows[:4]] == [
        f"qu*, {i}: {filler}[email]" for i in (0, 1, 1, 1)
    ]
    assert [row.sanitized for row in rows[4:]] == CORPUS[4:]


def test_uses_narrowest_safe_taxonomy_term_and_falls_back_to_removal(spark):
    sensitive_texts = [
        f"Case {i} has Glim Fever, takes zorvex and shows blueing" for i in range(4)
    ]
    taxonomy_rows = [
        ("aspirin", "drug"),
        ("case", "thing"),
        *(("zorvex", name) for name in ("antiglimmal", "drug", "thing")),
    ]
    clean_texts = [
        f"Case {i} has a cold and takes {'aspirin' if i % 2 else 'tea'}, shows"
        for i in range(60)
    ]
    policy = SanitizationPolicy(
        phrases=["glim fever"],
        taxonomy=table(spark, "term string, broader string", *taxonomy_rows),
    )
    first_row = min(
        sanitize(
            create_documents_df(spark, sensitive_texts + clean_texts), policy
        ).collect()
    )
    assert first_row.sanitized == "Case 0 has [listed], takes drug and shows [removed]"


def test_handles_duplicates_nulls_long_text_and_empty_input(spark):
    long_row = 3, "a" * 300_000
    docs_df = table(
        spark,
        "doc_id long, text string",
        (1, "a@b.cd"),
        (1, "a@b.cd"),
        (None, "10.0.0.1"),
        (2, None),
        long_row,
    )
    expected = [(1, "[email]"), (1, "[email]"), (None, "[ip]"), (2, ""), long_row]
    assert_rows(sanitize(docs_df).drop("spans"), expected)
    assert sanitize(docs_df.limit(0)).collect() == []
