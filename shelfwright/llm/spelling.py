"""Byte-level trigram spelling model with Witten-Bell interpolation.

Words never contain spaces, so the space byte serves as start padding and as the end-of-word marker.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwright.llm.arrays import list_sums
from shelfwright.llm.texts import Columns, Texts, map_texts

# Fixed-point scale, in nats. Integer weights make sums independent of summation order.
WEIGHT_UNIT = 2.0**-20

_SPACE_BYTE = ord(" ")


@dataclass(frozen=True)
class SpellingModel:
    """Trigram model: `rows` maps two-byte contexts to next-byte log-probabilities in `weights`."""

    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, words: DataFrame) -> "SpellingModel":
        """Train on a `text` column with one word per row. Empty input produces a uniform model."""

        def count_trigrams(texts: Texts, _: pa.RecordBatch) -> Columns:
            trigrams, counts = np.unique(_trigrams(texts)[0], return_counts=True)
            return {"gram": trigrams, "n": counts}

        counts_df = (
            map_texts(words, count_trigrams, "gram long, n long")
            .groupBy("gram")
            .sum("n")
        )
        trigrams, counts = (column.to_numpy() for column in counts_df.toArrow().columns)
        contexts, context_indices = np.unique(trigrams >> 8, return_inverse=True)
        trigram_counts = np.zeros((len(contexts), 256))
        trigram_counts[context_indices, trigrams % 256] = counts
        bigram_counts = np.bincount(trigrams % 2**16, counts, 2**16).reshape(256, 256)

        bigram_probs = _interpolate_probabilities(
            bigram_counts,
            _interpolate_probabilities(bigram_counts.sum(axis=0), 1 / 256),
        )
        trigram_probs = _interpolate_probabilities(
            trigram_counts, bigram_probs[contexts % 256]
        )
        rows = np.arange(2**16, dtype=np.int32) % 256
        rows[contexts] = 256 + np.arange(len(contexts))
        weights = np.rint(
            np.log(np.vstack([bigram_probs, trigram_probs])) / WEIGHT_UNIT
        )
        return cls(rows, weights.astype(np.int32))

    def weigh(self, words: Texts) -> np.ndarray:
        """Return each word's log-probability, including its end marker, in `WEIGHT_UNIT`s."""
        trigrams, offsets = _trigrams(words)
        return list_sums(
            self.weights[self.rows[trigrams >> 8], trigrams & 255], offsets, np.int64
        )


def _trigrams(words: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed trigram ending at each byte or end marker, and each word's offset."""
    codes = np.insert(words.codes, words.offsets[1:], _SPACE_BYTE).astype(np.int32)
    second = np.roll(codes, 1)
    first = np.where(second == _SPACE_BYTE, second, np.roll(codes, 2))
    return first << 16 | second << 8 | codes, words.offsets + np.arange(len(words) + 1)


def _interpolate_probabilities(
    counts: np.ndarray, lower_order: np.ndarray | float
) -> np.ndarray:
    """Convert each row of counts to probabilities with Witten-Bell smoothing.

    Rows with more distinct continuations give more weight to the `lower_order` distribution.
    """
    n_distinct = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + n_distinct * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + n_distinct
    )
