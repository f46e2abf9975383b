"""A unigram language model with additive smoothing, used as a baseline for context-aware models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.llm.counted_model import count_keys
from lapledger.llm.texts import SPACE_SEPARATED, TokenizedTexts

_EOS_KEY = 0


def _extract_token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(texts, SPACE_SEPARATED)
    keys = np.insert(words.hashes().view(np.int64), words.edges[1:], _EOS_KEY)
    return keys, words.edges + np.arange(len(words.edges))


class UnigramModel:
    """Estimates a token's probability as ``(count + s) / (tokens + s * (types + 1))``, where s is ``smoothing``.

    Texts are split on ASCII whitespace, with A-Z lowercased, and terminated by an EOS token. A null
    or empty text contains only the EOS token. Words are identified by a 64-bit hash.
    """

    def __init__(self, train_df: DataFrame, smoothing: float = 0.1):
        self.keys_of = _extract_token_keys
        self.counts = count_keys(train_df, _extract_token_keys)
        self.tokens, self.types = self.counts.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        self._smoothing = smoothing

    def values(self, keys_df: DataFrame) -> DataFrame:
        """Return each token's ``log10_p`` and a ``known`` flag, which is 1 if it occurs in the training data."""
        count = F.zeroifnull("count")
        smoothed_total = self.tokens + self._smoothing * (self.types + 1)
        return keys_df.join(self.counts, "key", "left").select(
            "key",
            F.log10((count + self._smoothing) / smoothed_total).alias("log10_p"),
            F.sign(count).alias("known"),
        )
