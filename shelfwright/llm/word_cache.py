"""Fixed-size cache of token ids for recently seen words, with vectorized batch lookup."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shelfwright.llm.arrays import lengths_to_offsets, ranges, row_hashes, mix64
from shelfwright.llm.texts import Texts

# With 16-bit ids, each slot takes 64 bytes and the whole cache takes 32 MiB.
N_SLOTS = 2**19
# Words exceeding either limit bypass the cache and are re-encoded in every batch.
MAX_WORD_BYTES = 32
MAX_IDS = 15

# The concatenated token ids of a batch of words, and the token count of each word.
WordIds = tuple[np.ndarray, np.ndarray]

_PREFIX_MASKS = (0xFF * np.tri(MAX_WORD_BYTES + 1, MAX_WORD_BYTES, -1, np.uint8)).view(
    np.uint64
)


class WordCache:
    """Direct-mapped cache: each word hashes to one slot and evicts that slot's previous entry.

    Slots store the full word, so a hash collision causes a cache miss but never returns wrong ids.
    """

    def __init__(self, max_id: int, n_slots: int = N_SLOTS):
        self._spellings = np.zeros((n_slots, MAX_WORD_BYTES // 8), np.uint64)
        # Row layout: token ids, arbitrary padding, then the token count in the last column.
        self._rows = np.zeros((n_slots, MAX_IDS + 1), np.min_scalar_type(max_id))

    def ids_of(self, words: Texts, encode: Callable[[pa.Array], WordIds]) -> WordIds:
        """Return the token ids of `words`, calling `encode` on misses and caching the results."""
        keys = _pad_words(words)
        fits_key = np.diff(words.offsets) <= MAX_WORD_BYTES
        slots = (mix64(row_hashes(keys)) % len(self._rows)).astype(np.int64)
        key_mismatch = (self._spellings.take(slots, axis=0) != keys).any(axis=1)
        misses = np.flatnonzero(key_mismatch | ~fits_key)
        new_ids, new_counts = encode(words.to_arrow().take(misses))

        rows = self._rows.take(slots, axis=0)
        ids = np.concatenate([rows.ravel(), new_ids.astype(rows.dtype)])
        starts = np.arange(len(words)) * rows.shape[1]
        counts = rows[:, -1].astype(np.int64)
        starts[misses], counts[misses] = (
            rows.size + lengths_to_offsets(new_counts)[:-1],
            new_counts,
        )

        cacheable = misses[fits_key[misses] & (new_counts <= MAX_IDS)]
        write_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        inserts = cacheable[first_indices]
        self._spellings[write_slots] = keys[inserts]
        self._rows[write_slots, :-1] = ids.take(
            starts[inserts, None] + np.arange(MAX_IDS), mode="clip"
        )
        self._rows[write_slots, -1] = counts[inserts]
        return ids[ranges(starts, counts)], counts


def _pad_words(words: Texts) -> np.ndarray:
    """Build fixed-width keys by inverting and zero-padding each word's leading bytes.

    UTF-8 never contains 0xFF, so an inverted byte cannot be mistaken for padding.
    """
    inverted = np.append(~words.codes, np.zeros(MAX_WORD_BYTES, np.uint8))
    rows = sliding_window_view(inverted, MAX_WORD_BYTES)[words.offsets[:-1]]
    return rows.view(np.uint64) & _PREFIX_MASKS.take(
        np.diff(words.offsets), axis=0, mode="clip"
    )
