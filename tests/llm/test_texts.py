import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lapledger.llm.arrays import (
    unique_per_segment,
    lengths_to_offsets,
    iter_batch_slices,
    segment_sums,
)
from lapledger.llm.texts import ALPHANUMERIC, SPACE_SEPARATED, TokenizedTexts, shingles

text_batches = st.lists(
    st.none() | st.text("aAbÉ9 \t\n.,\x00\x1c😀", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None)
@given(text_batches)
def test_tokens_match_regex_and_share_hashes_only_when_equal(texts):
    for normalization, pattern in (
        (ALPHANUMERIC, rb"[a-z0-9\x80-\xff]+"),
        (SPACE_SEPARATED, rb"[^ \t-\r]+"),
    ):
        expected = [
            re.findall(pattern, (text or "").encode().lower()) for text in texts
        ]
        tokenized = TokenizedTexts(pa.array(texts, pa.string()), normalization)
        tokens = tokenized.spellings().to_pylist()
        assert tokens == sum(expected, []) and tokenized.counts.tolist() == list(
            map(len, expected)
        )
        assert (
            len(set(zip(tokens, tokenized.hashes())))
            == len(set(tokens))
            == len(set(tokenized.hashes()))
        )


def test_hash_depends_on_every_byte_of_long_token():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert len(set(TokenizedTexts(pa.array(variants), ALPHANUMERIC).hashes())) == 100


def test_shingles_respect_text_boundaries_and_short_text_yields_one_shingle():
    tokenized = TokenizedTexts(
        pa.array(["a b c d", "", "b c d", "b c", "c b"]), ALPHANUMERIC
    )
    shingle_hashes, offsets = shingles(tokenized.hashes(), tokenized.edges, 3)
    assert offsets.tolist() == [0, 2, 2, 3, 4, 5]
    assert shingle_hashes[1] == shingle_hashes[2] and len(set(shingle_hashes)) == 4


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 4), max_size=6), min_size=1, max_size=6))
def test_ragged_array_helpers_match_python_lists(segments):
    lengths = np.array([len(segment) for segment in segments])
    flat_values = np.array(sum(segments, []), np.int64)
    offsets = lengths_to_offsets(lengths)
    assert segment_sums(flat_values, offsets).tolist() == list(map(sum, segments))
    values, counts, unique_offsets = unique_per_segment(flat_values, offsets)
    assert [
        np.repeat(values[a:b], counts[a:b]).tolist()
        for a, b in zip(unique_offsets, unique_offsets[1:])
    ] == list(map(sorted, segments))
    batches = list(iter_batch_slices(lengths, 4))
    assert sum((segments[batch] for batch in batches), []) == segments and all(
        lengths[batch][:-1].sum() < 4 for batch in batches
    )
