"""Batches of texts inside a task: bounded portions, words, and their hashes."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from lapledger.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    iter_batch_slices,
    ranges,
    hash_uint64,
    segment_sums,
)

# Small enough for the arrays derived from one portion to stay in the processor's cache.
BATCH_BYTES = 1 << 19

_SPACE_BYTE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_normalization_table(separators: Iterable[int]) -> bytes:
    """A byte table that lower-cases A-Z and turns the separators into blanks."""
    blanks = set(separators)
    return bytes(_SPACE_BYTE if byte in blanks else byte for byte in range(256)).lower()


# Words are runs of ASCII letters and digits and of any characters outside ASCII.
ALPHANUMERIC = _build_normalization_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)
# Words are whatever lies between ASCII white space.
SPACE_SEPARATED = _build_normalization_table(string.whitespace.encode())


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """The bytes of each text; a null text has none."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def iter_text_slices(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Runs of whole texts of about ``limit`` bytes."""
    return iter_batch_slices(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def make_text_udf(
    prepare: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    portion_bytes: int = BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """A column function from a batch function, which ``prepare`` builds once in every task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = prepare()
        for texts in batches:
            for rows in iter_text_slices(texts, portion_bytes):
                yield compute(texts[rows])

    # The mark keeps the optimizer from running the function once for a filter and again for the result.
    return F.arrow_udf(apply, result_type).asNondeterministic()


class TokenizedTexts:
    """The words of some texts, end to end. Those of text ``i`` are ``edges[i]`` up to ``edges[i + 1]``."""

    def __init__(self, texts: pa.Array, folding: bytes):
        encoded = to_utf8_bytes(texts)
        self.folded = np.frombuffer(
            b" ".join([b"", *encoded, b" " * 8]).translate(folding), np.uint8
        )
        inside = self.folded != _SPACE_BYTE
        self._turns = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts = self._turns[::2]
        self.lengths = self._turns[1::2] - self.starts
        self.edges = np.searchsorted(
            self.starts,
            lengths_to_offsets(np.array([len(text) + 1 for text in encoded], np.int64)),
        )
        self.counts = np.diff(self.edges)

    def spellings(self) -> pa.Array:
        """Each word's bytes."""
        if not len(self.starts):
            return pa.array([], pa.large_binary())
        buffers = [None, pa.py_buffer(self._turns), pa.py_buffer(self.folded)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self._turns) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(self._turns), 2))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all the bytes of each word, taken eight at a time."""
        octets = np.ndarray((len(self.folded) - 7,), "<u8", self.folded, strides=(1,))

        def octet(starts: np.ndarray, left: np.ndarray) -> np.ndarray:
            return octets[starts] & _LOW_BYTE_MASKS[np.minimum(left, 8)]

        hashes = hash_uint64(
            octet(self.starts, self.lengths)
            + self.lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long = np.flatnonzero(self.lengths > 8)
        further = (self.lengths[long] - 1) // 8
        word = np.repeat(long, further)
        skipped = 8 * ranges(1, further)
        rest = octet(self.starts[word] + skipped, self.lengths[word] - skipped)
        hashes[long] += segment_sums(
            hash_uint64(hash_uint64(rest) + skipped.view(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(further),
            np.uint64,
        )
        return hashes


def shingles(
    hashes: np.ndarray, edges: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and their edges. A shorter text is one run."""
    counts = np.diff(edges)
    padding = np.arange(len(edges)) * (size - 1)
    padded = np.zeros(len(hashes) + padding[-1] + size, np.uint64)
    padded[ranges((edges + padding)[:-1], counts)] = hashes
    runs = padded[:-size].copy()
    for step in range(1, size):
        runs *= GOLDEN_RATIO_64
        runs += padded[step : step - size]
    per_text_runs = np.maximum(counts - size + 1, np.minimum(counts, 1))
    return runs[ranges((edges + padding)[:-1], per_text_runs)], lengths_to_offsets(
        per_text_runs
    )
