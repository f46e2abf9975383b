import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lapledger.llm import queries
from lapledger.llm.counted_model import score_texts
from lapledger.llm.ppm import PpmModel
from lapledger.llm.unigram import UnigramModel
from tests.llm.made_up import (
    create_documents_df,
    random_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_rows, table


class ReferencePpm:
    """Byte-level reference implementation of PPM (escape method C) with an explicit exclusion set."""

    def __init__(self, texts, order):
        self.order = order
        self.successors = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.steps(text):
                for start in range(order + 1):
                    self.successors[context[start:]][symbol] += 1

    def steps(self, text):
        padded = b"\xff" * self.order + (text or "").encode().lower() + b"\xff"
        return [
            (padded[i - self.order : i], padded[i])
            for i in range(self.order, len(padded))
        ]

    def probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if symbol_counts := self.successors.get(context[start:]):
                denominator = sum(
                    count
                    for candidate, count in symbol_counts.items()
                    if candidate not in excluded
                ) + len(symbol_counts)
                if symbol in symbol_counts:
                    return escape_prob * symbol_counts[symbol] / denominator
                escape_prob *= len(symbol_counts) / denominator
                excluded |= symbol_counts.keys()
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        return sum(math.log10(self.probability(*step)) for step in self.steps(text))


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def test_query_matches_reference_models(spark, tmp_path):
    texts = [
        None,
        "",
        " \t",
        "Ünseen 😀 BYTES\x00",
        random_text(0, 5000),
        *(random_text(seed, 60).title() for seed in range(1, 60)),
    ]
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in range(len(texts))
    ]
    texts[held_out.index(True, 5)] += " quixotic"
    train_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    reference_ppm = ReferencePpm(train_texts, 5)
    token_counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = token_counts.total() + 0.1 * (len(token_counts) + 1)
    expected = [
        (
            doc_id,
            held_out[doc_id],
            len(tokens(text)),
            sum(token in token_counts for token in tokens(text)),
            token_counts.total(),
            sum(
                math.log10((token_counts[token] + 0.1) / smoothed_total)
                for token in tokens(text)
            ),
            reference_ppm.score(text),
        )
        for doc_id, text in enumerate(texts)
    ]
    input_dir = write_tables(
        tmp_path, documents={"doc_id": range(len(texts)), "text": texts}
    )
    assert_rows(
        queries.language_model_scores(spark, input_dir).drop("bits_per_byte"), expected
    )


@pytest.mark.usefixtures("many_partitions")
def test_model_above_broadcast_threshold_matches_reference_and_sums_to_one(spark):
    train_texts = [random_text(seed, 50) for seed in range(10)]
    model = PpmModel(
        with_conflicting_columns(create_documents_df(spark, train_texts)), order=2
    )
    reference_ppm = ReferencePpm(train_texts, 2)
    rows = [
        (1, train_texts[0]),
        (1, train_texts[0]),
        (None, random_text(77, 50)),
        (2, "zzz"),
        (3, None),
    ]
    docs_df = with_conflicting_columns(table(spark, "doc_id long, text string", *rows))
    scored_df = score_texts(docs_df, {"m": model}, broadcast_keys=20)
    assert_rows(
        scored_df.select("doc_id", "m.log10_p"),
        [(doc_id, reference_ppm.score(text)) for doc_id, text in rows],
    )

    keys = [
        (int.from_bytes([1, *context, byte]),)
        for context in (b"ba", b"qa", b"qq")
        for byte in range(256)
    ]
    by_context = model.values(table(spark, "key long", *keys)).groupBy(
        F.shiftright("key", 8).alias("context")
    )
    assert_rows(
        by_context.agg(F.sum(F.pow(10, "log10_p"))).drop("context"), [(1.0,)] * 3
    )


def test_untrained_models_are_uniform_and_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    models = {"bytes": PpmModel(empty_df), "words": UnigramModel(empty_df)}
    scored_df = score_texts(create_documents_df(spark, ["ab"]), models)
    assert_rows(
        scored_df.select("bytes.log10_p", "words.log10_p"),
        [(3 * math.log10(1 / 256), 0.0)],
    )
    assert score_texts(empty_df, {"words": models["words"]}).collect() == []
