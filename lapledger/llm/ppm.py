"""A pretrained byte-level prediction by partial matching (PPM) model (Cleary and Witten, 1984; Moffat, 1990).

Each byte is predicted from the longest context it followed in training. Every longer context that
was observed, but never followed by that byte, incurs an escape. A context's escape count is its
number of distinct successors (method C), and after an escape those successors are excluded from
the shorter context. Unseen bytes share the final escape probability uniformly.

The context trie is stored as two tables, so it can scale to any size. Each byte n-gram is encoded
as an integer key: a leading 1 bit followed by its bytes in big-endian order. Dropping the low byte
gives its context, and dropping the high byte gives its backoff n-gram. Every successor of a context
also follows the next shorter context, so exclusions are precomputed per node and included in its
``log10_escape``.

Texts are encoded as UTF-8 with A-Z lowercased. A boundary byte that never occurs in UTF-8 pads the
initial contexts and terminates each text, so probabilities sum to 1 over all texts. A null or empty
text consists of the terminator alone. With no training data, every byte has probability 1/256.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapledger.llm.arrays import lengths_to_offsets
from lapledger.llm.counted_model import count_keys
from lapledger.llm.tables import materialize_to_scratch
from lapledger.llm.texts import to_utf8_bytes
from lapledger.operators.joins import lookup

DEFAULT_ORDER = 5

_ALPHABET_SIZE = 256
_BOUNDARY = b"\xff"
_ROOT_KEY = 1


def _extract_ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of the n-gram ending at each byte and terminator, and the per-text offsets."""
    encoded = to_utf8_bytes(texts)
    joined = (_BOUNDARY * 7).join([b"", *encoded, b""]).lower()
    windows = np.ndarray((len(joined) - 7,), ">i8", joined, strides=(1,))
    lengths = np.array([len(text) + 1 for text in encoded], np.int64)
    starts = lengths_to_offsets(lengths + 6).tolist()
    keys = np.concatenate(
        [windows[start : start + count] for start, count in zip(starts, lengths)],
        dtype=np.int64,
    )
    keys &= (1 << 8 * (order + 1)) - 1
    keys |= 1 << 8 * (order + 1)
    return keys, lengths_to_offsets(lengths)


def _suffix_key(key: Column, num_bytes: int) -> Column:
    return key.bitwiseAND((1 << 8 * num_bytes) - 1) + (1 << 8 * num_bytes)


class PpmModel:
    """A PPM model trained on all of ``train_docs``, with contexts of up to ``order`` bytes (at most 6).

    ``edges`` holds the conditional ``log10_p`` of each observed n-gram's last byte, keyed by ``name``.
    ``nodes`` holds the ``log10_escape`` of each observed ``context``.
    """

    def __init__(self, train_docs: DataFrame, order: int = DEFAULT_ORDER):
        if not 0 <= order <= 6:
            raise ValueError("a context and its successor must fit into seven bytes")
        self.order = order
        self.keys_of = partial(_extract_ngram_keys, order=order)
        self.counts = count_keys(train_docs, self.keys_of)

        count = F.col("count")
        context_window = Window.partitionBy("context")
        by_ngram = self.counts.select(F.inline(self._suffixes()), count).groupBy(
            "name", "shorter"
        )
        edges = by_ngram.agg(F.sum(count).alias("count")).withColumn(
            "context", F.shiftright("name", 8)
        )
        edges = edges.withColumn("mass", F.sum(count + 1).over(context_window))
        self.edges = materialize_to_scratch(
            edges.withColumn("log10_p", F.log10(count / F.col("mass")))
        ).rows
        self.nodes = materialize_to_scratch(self._escapes()).rows

    def values(self, keys: DataFrame) -> DataFrame:
        """Return the ``log10_p`` of the last byte of each full-length n-gram, given its context."""
        probabilities = self.edges.select("name", "log10_p")
        joined = materialize_to_scratch(
            keys.join(probabilities.withColumnRenamed("name", "key"), "key", "left")
        ).rows
        log10_p = F.col("log10_p")
        backoffs = joined.filter(log10_p.isNull()).select(
            "key", F.explode(self._suffixes()["name"]).alias("name")
        )
        backoffs = lookup(backoffs, probabilities, ["name"], "left").withColumn(
            "context", F.shiftright("name", 8)
        )
        escape_log10_p = F.zeroifnull(
            F.sum(F.when(log10_p.isNull(), F.col("log10_escape")))
        )
        match_log10_p = F.coalesce(
            F.max_by(log10_p, F.when(log10_p.isNotNull(), F.col("name"))),
            -F.log10(F.lit(_ALPHABET_SIZE)),
        )
        backoffs_by_key = lookup(backoffs, self.nodes, ["context"], "left").groupBy(
            "key"
        )
        return joined.filter(log10_p.isNotNull()).unionByName(
            backoffs_by_key.agg((escape_log10_p + match_log10_p).alias("log10_p"))
        )

    def _suffixes(self) -> Column:
        """Return the key (``name``) and backoff key (``shorter``) of every suffix of the ``key`` n-gram."""
        key = F.col("key")
        return F.array(
            *(
                F.struct(
                    _suffix_key(key, length + 1).alias("name"),
                    _suffix_key(key, length).alias("shorter"),
                )
                for length in range(self.order + 1)
            )
        )

    def _escapes(self) -> DataFrame:
        """Compute each context's log10 escape probability, including the renormalisation factor for exclusion.

        The root backs off to a uniform model in which each of the 256 bytes has a count of one.
        """
        backoff_edges = self.edges.select(
            F.col("name").alias("shorter"),
            F.col("count").alias("count_below"),
            F.col("mass").alias("mass_below"),
        )
        is_root = F.col("context") == _ROOT_KEY
        excluded_mass = F.sum(F.when(is_root, 1).otherwise(F.col("count_below")))
        backoff_mass = F.max(
            F.when(is_root, _ALPHABET_SIZE).otherwise(F.col("mass_below"))
        )
        escape_weight = (
            F.count("*")
            / F.max("mass")
            * F.try_divide(backoff_mass, backoff_mass - excluded_mass)
        )
        return (
            self.edges.join(backoff_edges, "shorter", "left")
            .groupBy("context")
            .agg(F.log10(escape_weight).alias("log10_escape"))
        )
