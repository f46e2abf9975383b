import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapledger.llm import queries
from lapledger.llm.decontamination import (
    DecontaminationConfig,
    build_contamination_report,
    drop_contaminated,
    find_longest_matches,
)
from lapledger.llm.suffix_array import SuffixArray
from tests.llm.made_up import (
    create_documents_df,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_rows, get_query_plan, get_sample_dir, table

BENCHMARK_WORDS = random_words(1, 40)
BENCHMARK_ITEMS = [
    (10, " ".join(BENCHMARK_WORDS)),
    (9, " ".join(BENCHMARK_WORDS[20:] + random_words(2, 10))),
    (2, "Short, whole item"),
    (2, "Short, whole item"),
    (3, "la " * 30),
    (4, ""),
    (5, None),
    (None, "nameless item"),
]
TEXTS = [
    f"{random_text(3, 30)} {', '.join(BENCHMARK_WORDS[5:30]).replace('ba', 'BA')}. {random_text(4, 30)}",
    " ".join(BENCHMARK_WORDS[:12]),
    " ".join(BENCHMARK_WORDS[12:]),
    " ".join(BENCHMARK_WORDS[:13] + random_words(5, 247)),
    " ".join(BENCHMARK_WORDS[:13] + random_words(5, 248)),
    "a short whole item, and a short whole",
    "short whole",
    "item NAMELESS item",
    "la " * 3000,
    f"{random_text(6, 60_000)} {' '.join(BENCHMARK_WORDS)}",
    "?!",
    "",
    None,
]


def split(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(docs, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        item_tokens = split(text)
        size = min(13, len(item_tokens))
        for start in range(len(item_tokens) - size + 1 if item_tokens else 0):
            item_ids_by_ngram[tuple(item_tokens[start : start + size])].add(
                "" if item_id is None else str(item_id)
            )
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        doc_tokens = split(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(doc_tokens) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(doc_tokens[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(doc_tokens), len(matched_positions), sorted(
            matched_ids
        ), bool(matched_positions) and 20 * len(matched_positions) >= len(doc_tokens)


@pytest.fixture
def benchmark(spark):
    return table(spark, "item_id long, text string", *BENCHMARK_ITEMS)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted_up_to_sentinel(token_ids):
    token_ids = [*token_ids, 0]
    order = SuffixArray(
        np.array(token_ids, np.int32), depth=len(token_ids)
    ).order.tolist()
    suffixes = [token_ids[start : token_ids.index(0, start)] for start in order]
    assert suffixes == sorted(suffixes) and sorted(order) == [
        position for position, token_id in enumerate(token_ids) if token_id
    ]


@pytest.mark.parametrize(
    "screening",
    [DecontaminationConfig(), DecontaminationConfig(shard_bytes=500, block_bytes=300)],
)
def test_edge_cases_match_brute_force_across_shard_and_block_sizes(
    spark, benchmark, screening
):
    rows = [*enumerate(TEXTS), (0, TEXTS[0]), (None, TEXTS[2])]
    docs_df = with_conflicting_columns(table(spark, "doc_id long, text string", *rows))
    report_df = build_contamination_report(docs_df, benchmark, screening)
    assert_rows(
        report_df.drop("longest_match", "matches"),
        brute_force_contamination(rows, BENCHMARK_ITEMS),
    )


def test_reports_maximal_match_once_with_document_and_item_offsets(spark, benchmark):
    [row] = build_contamination_report(
        create_documents_df(spark, TEXTS[:1]), benchmark
    ).collect()
    assert row.longest_match == 25 and row.matches == [(30, 25, "10", 5)]


def test_finds_longest_match_per_suffix_across_shards(spark):
    texts = [random_text(seed, 150) for seed in range(6)] + [
        " ".join(BENCHMARK_WORDS[7:11])
    ]
    item_tokens = split(" ".join(BENCHMARK_WORDS))
    tokenized_docs = [split(text) for text in texts]

    def common_prefix_length(a, b):
        return next(
            (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
        )

    doc_suffixes = [
        (doc_id, start, doc[start:])
        for doc_id, doc in enumerate(tokenized_docs)
        for start in range(len(doc))
    ]
    longest_matches = [
        max(
            (
                (common_prefix_length(item_tokens[offset:], suffix), doc_id, start)
                for doc_id, start, suffix in doc_suffixes
            ),
            key=lambda match: match[0],
        )
        for offset in range(len(item_tokens))
    ]
    result_df = find_longest_matches(
        create_documents_df(spark, texts),
        table(spark, "item_id long, text string", BENCHMARK_ITEMS[0]),
        DecontaminationConfig(shard_bytes=2000),
    )
    assert_rows(
        result_df,
        [
            ("10", offset, *match)
            for offset, match in enumerate(longest_matches)
            if match[0]
        ],
    )


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark, benchmark):
    docs_df = with_conflicting_columns(create_documents_df(spark, TEXTS))
    clean_df = drop_contaminated(docs_df, benchmark)
    assert "Exchange" not in get_query_plan(clean_df)
    assert_rows(
        clean_df,
        [row for row in docs_df.collect() if row.doc_id in (1, 4, 6, 9, 10, 11, 12)],
    )


def test_handles_empty_inputs(spark, benchmark):
    assert (
        build_contamination_report(create_documents_df(spark, []), benchmark).count()
        == 0
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, TEXTS[:3]), benchmark.limit(0)
        ).count()
        == 3
    )


def test_query_matches_brute_force(spark):
    sample_dir = get_sample_dir("sf0.001")
    docs = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_sample_rows(sample_dir, "benchmark")
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(matched_ids),
            hashlib.sha256(",".join(matched_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, n_words, n_matched, matched_ids, is_contaminated in brute_force_contamination(
            docs, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows(
        queries.benchmark_contamination(spark, sample_dir).drop("longest_match"),
        expected,
    )
