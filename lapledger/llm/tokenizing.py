"""Batch encoding of texts into token ids with the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from array import array
from codecs import charmap_decode

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lapledger.llm.arrays import lengths_to_offsets
from lapledger.llm.texts import iter_text_slices, to_utf8_bytes

_MEMO_PIECES = 600_000
_CACHE_BYTES = 64 << 20

_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# A byte-level vocabulary maps printable bytes to their Latin-1 characters and the rest, in order, to code points from 256 up.
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
_BYTE_SYMBOLS = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)

_ALPHANUMERIC, _MARK, _SPACE, _OTHER = range(4)
_BYTE_KINDS = bytes(
    (
        _ALPHANUMERIC
        if byte.isalnum()
        else _SPACE if byte in b" \n" else _MARK if b"!" <= byte <= b"~" else _OTHER
    )
    for byte in (bytes([code]) for code in range(256))
)
# UTF-8 lead bytes of the two-byte characters from U+00C0 up, none of which is whitespace.
_VISIBLE_LEAD_BYTE_RANGE = 0xC3, 0xDF


class TextEncoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A standard byte-level tokenizer encodes each word independently, so texts are pre-tokenized into
    pieces and looked up in a bounded cache. Only cache misses go through the tokenizer. All other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_pieces = _encodes_words_independently(json.loads(definition))
        self._pieces = pa.array([], pa.large_string())
        self._piece_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. A null text yields an empty array."""
        if not self._by_pieces:
            return _concat_packed_ids(
                self._run_tokenizer(texts.fill_null("")), np.arange(len(texts) + 1)
            )
        pre_tokenized = (
            _pre_tokenize(texts[row_slice]) for row_slice in iter_text_slices(texts)
        )
        batches = [
            (pieces.dictionary_encode(), edges) for pieces, edges in pre_tokenized
        ]
        token_ids = []
        for (pieces, edges), cache_indices in zip(
            batches, self._memorize([pieces.dictionary for pieces, _ in batches])
        ):
            packed_ids = self._piece_ids.take(cache_indices).take(pieces.indices)
            token_ids += _concat_packed_ids(packed_ids, edges)
        # Frequent pieces tend to be cached early, so evict the newest entries first.
        while (
            len(self._pieces) > _MEMO_PIECES
            or self._pieces.nbytes + self._piece_ids.nbytes > _CACHE_BYTES
        ):
            new_size = len(self._pieces) * 4 // 5
            self._pieces, self._piece_ids = (
                self._pieces[:new_size],
                self._piece_ids[:new_size],
            )
        pa.default_memory_pool().release_unused()
        return token_ids

    def _memorize(self, piece_batches: list[pa.Array]) -> list[np.ndarray]:
        """Tokenize and cache unseen pieces, and return the cache index of every piece in each batch.

        Cached pieces are looked up in the requested pieces, so that the hash table is built on the smaller side.
        """
        requested = pa.concat_arrays(piece_batches).dictionary_encode()
        cache_indices = np.full(len(requested.dictionary) + 1, -1)
        cache_indices[
            pc.index_in(self._pieces, requested.dictionary).fill_null(-1).to_numpy()
        ] = np.arange(len(self._pieces))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))
        new_pieces = requested.dictionary.take(cache_misses)
        all_ids = pa.concat_arrays([self._piece_ids, self._run_tokenizer(new_pieces)])
        self._pieces, self._piece_ids = (
            pa.concat_arrays([self._pieces, new_pieces]),
            all_ids,
        )
        return np.split(
            cache_indices[requested.indices.to_numpy()],
            np.cumsum([len(pieces) for pieces in piece_batches])[:-1],
        )

    def _run_tokenizer(self, texts: pa.Array) -> pa.Array:
        """Tokenize each text and return its ids packed as 32-bit integers."""
        model, packed_ids = self._tokenizer.model, []
        for text in texts.to_pylist():
            if self._by_pieces and _PLAIN_WORD_PATTERN.fullmatch(text):
                # Fast path: the pre-tokenizer would not split this piece, and calling the model directly is 3x faster.
                token_ids = [
                    token.id
                    for token in model.tokenize(
                        charmap_decode(text.encode(), "strict", _BYTE_SYMBOLS)[0]
                    )
                ]
            else:
                token_ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            packed_ids.append(array("I", token_ids).tobytes())
        return pa.array(packed_ids, pa.large_binary())


def _concat_packed_ids(packed_ids: pa.Array, edges: np.ndarray) -> list[np.ndarray]:
    """Return one array of token ids for each range of packed values between consecutive ``edges``."""
    _, offsets_buffer, data_buffer = packed_ids.buffers()
    token_offsets = (
        np.frombuffer(offsets_buffer, np.int64, len(packed_ids) + 1)[edges] // 4
    )
    return np.split(
        np.frombuffer(data_buffer, np.uint32, token_offsets[-1]), token_offsets[1:-1]
    )


def _encodes_words_independently(definition: dict) -> bool:
    """Return whether the tokenizer splits on the standard byte-level regex, with no processing across word boundaries."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens") or []
    _, added_edges = _pre_tokenize(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and all(_is_standalone_token(token) for token in added_tokens)
        and added_edges[-1] == len(added_tokens)
    )


def _is_standalone_token(token: dict) -> bool:
    """Return whether an added token starts with ``<``, like ``<|end|>``, and matches regardless of surrounding text."""
    return token["content"].startswith("<") and not (
        token["lstrip"] or token["rstrip"] or token["single_word"]
    )


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces, and return the pieces with each text's offsets into them.

    Texts are split only where the byte-level regex is guaranteed to split them: before a space or
    newline that follows a visible character, after such a newline if a letter or digit comes next,
    and between a letter or digit and a period or comma.
    """
    encoded = to_utf8_bytes(texts)
    joined = b"".join(encoded)
    data = np.frombuffer(joined, np.uint8)
    byte_kinds = np.frombuffer(joined.translate(_BYTE_KINDS), np.uint8)
    is_visible_char_end = byte_kinds <= _MARK
    is_visible_char_end[1:] |= (data[:-1] >= _VISIBLE_LEAD_BYTE_RANGE[0]) & (
        data[:-1] <= _VISIBLE_LEAD_BYTE_RANGE[1]
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible_char_end[:-1] & (byte_kinds[1:] == _SPACE)
    is_boundary[1:-1] |= (
        is_boundary[:-2] & (data[:-1] == ord("\n")) & (byte_kinds[1:] == _ALPHANUMERIC)
    )
    is_boundary[1:-1] |= (byte_kinds[:-1] == _ALPHANUMERIC) & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    text_offsets = lengths_to_offsets(
        np.array([len(text) for text in encoded], np.int64)
    )
    is_boundary[text_offsets] = True

    piece_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(joined)]
    return pa.Array.from_buffers(
        pa.large_string(), len(piece_offsets) - 1, buffers
    ), np.searchsorted(piece_offsets, text_offsets)
