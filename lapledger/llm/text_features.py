"""Feature extraction for text quality models: shape statistics and a hashed bag-of-words profile."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from lapledger.llm.arrays import unique_per_segment, is_run_start, segment_sums
from lapledger.llm.texts import SPACE_SEPARATED, TokenizedTexts, shingles, to_utf8_bytes

NUM_SHAPE_FEATURES = 16
NUM_PROFILE_BUCKETS = 128

_CHARACTER_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n",
    b".,;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+=@^_`~",
    b"/<>[\\]{|}",
)
_BYTE_CLASS_TABLE = np.array(
    [[byte in members for members in _CHARACTER_CLASSES] for byte in range(256)],
    np.int64,
)
_PHRASE_WORDS = 3


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text.

    Each row holds the word count, ``NUM_SHAPE_FEATURES`` shape features and ``NUM_PROFILE_BUCKETS``
    relative frequencies of hashed words. The shape features are the fractions of ten character
    classes, short words, long words, consecutive duplicate words and duplicate phrases, plus two
    measures of lexical diversity. All features are language-agnostic.
    """
    words = TokenizedTexts(texts, SPACE_SEPARATED)
    hashes = words.hashes()
    counts = np.maximum(words.counts, 1)
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in to_utf8_bytes(texts)
        ]
    )

    repeats_previous = ~is_run_start(hashes)
    repeats_previous[words.edges[words.edges < len(hashes)]] = False
    _, term_counts, distinct_offsets = unique_per_segment(hashes, words.edges)
    phrases, phrase_offsets = shingles(hashes, words.edges, _PHRASE_WORDS)
    repeated_phrases = np.diff(phrase_offsets) - np.diff(
        unique_per_segment(phrases, phrase_offsets)[2]
    )

    flat_indices = np.repeat(
        np.arange(len(texts)) * NUM_PROFILE_BUCKETS, words.counts
    ) + (hashes % NUM_PROFILE_BUCKETS).view(np.int64)
    profile = np.bincount(
        flat_indices, minlength=len(texts) * NUM_PROFILE_BUCKETS
    ).reshape(len(texts), -1)
    return np.column_stack(
        [
            words.counts,
            byte_counts
            @ _BYTE_CLASS_TABLE
            / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1),
            segment_sums(words.lengths <= 3, words.edges) / counts,
            segment_sums(words.lengths > 15, words.edges) / counts,
            segment_sums(repeats_previous, words.edges) / counts,
            repeated_phrases / counts,
            segment_sums(term_counts * (term_counts - 1), distinct_offsets) / counts**2,
            np.log(np.diff(distinct_offsets) + 2) / np.log(words.counts + 2),
            profile / counts[:, None],
        ]
    ).astype(np.float32)
