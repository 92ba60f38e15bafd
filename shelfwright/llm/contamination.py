"""Benchmark contamination detection using word-level Wu-Manber search (Wu and Manber, 1994)."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from shelfwright.llm.arrays import to_list_array, lengths_to_offsets, ranges, row_hashes
from shelfwright.llm.frames import unique_column_name, with_struct_fields
from shelfwright.llm.sparse_join import sparse_lookup
from shelfwright.llm.texts import Columns, Texts, share, make_text_udf, whole_text
from shelfwright.operators.projection import union_all
from shelfwright.scratch import materialize

# Word delimiters: every ASCII character except digits and lowercase letters.
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
# Number of words per block in the shift table.
BLOCK_SIZE = 2
# Number of words scanned per cursor. All cursors in a slice advance in one vectorized step.
STRETCH = 96
# Approximate benchmark size broadcast per pass. Larger benchmarks need multiple passes.
BENCHMARK_BYTES_PER_PASS = 2**23


class WuManber:
    """Multi-pattern matcher for distinct, equal-length patterns, given as rows of word ids."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(BLOCK_SIZE, self.length)
        self.bits = max(16, (8 * len(patterns)).bit_length())
        # Shift table: how far a cursor can safely advance, keyed by the hash of its last block.
        self.shifts = np.full(1 << self.bits, self.length - self.block + 1, np.int16)
        for end in range(self.block, self.length + 1):
            self.shifts[self._slots(patterns[:, end - self.block : end])] = (
                self.length - end
            )
        keys = self._bucket_keys(patterns)
        self.by_bucket = np.argsort(keys)
        self.keys = keys[self.by_bucket]

    def find(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlaps."""
        starts = self.candidate_ends(word_ids) - self.length
        windows = word_ids[starts[:, None] + np.arange(self.length)]
        keys = self._bucket_keys(windows)
        bucket_starts = np.searchsorted(self.keys, keys)
        bucket_sizes = np.searchsorted(self.keys, keys, "right") - bucket_starts
        window_ids = np.repeat(np.arange(len(starts)), bucket_sizes)
        pattern_ids = self.by_bucket[ranges(bucket_starts, bucket_sizes)]
        is_match = (windows[window_ids] == self.patterns[pattern_ids]).all(axis=1)
        return starts[window_ids[is_match]], pattern_ids[is_match]

    def candidate_ends(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the match end positions that the shift table cannot rule out."""
        cursors = np.arange(self.length, len(word_ids) + 1, STRETCH)
        limits = np.minimum(cursors + STRETCH, len(word_ids) + 1)
        ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._slots(word_ids[cursors[:, None] + np.arange(-self.block, 0)])
            ]
            ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(ends)

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return row_hashes(blocks) >> (64 - self.bits)

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        """Pack each window's last-block hash (its bucket) and prefix hash into one key."""
        suffixes = windows[:, -self.block :]
        prefixes = windows[:, : -self.block]
        return self._slots(suffixes) << 32 | row_hashes(prefixes) >> 32


class BenchmarkIndex:
    """Index of the word n-grams in benchmark items, with one matcher per n-gram length."""

    def __init__(self, item_ids: pa.Array, texts: Texts, window: int):
        self.item_ids = item_ids
        words = texts.ascii_lower().words(SEPARATORS)
        self.vocabulary, word_ids = words.distinct()
        lengths = np.minimum(words.counts, window)
        self.searches = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            n_windows = words.counts[item_indices] - length + 1
            windows = np.lib.stride_tricks.sliding_window_view(word_ids, length)
            windows = windows[ranges(words.offsets[item_indices], n_windows)]
            patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
            postings = np.repeat(item_indices, n_windows)[np.argsort(pattern_ids)]
            self.searches.append(
                (
                    WuManber(patterns),
                    postings,
                    lengths_to_offsets(np.bincount(pattern_ids)),
                )
            )

    def scan(self, texts: Texts) -> Columns:
        words = texts.ascii_lower().words(SEPARATORS)
        word_ids = words.index_in(self.vocabulary)
        is_hit = np.zeros(len(words), bool)
        text_item_pairs = [np.zeros(0, np.int64)]
        for matcher, postings, offsets in self.searches:
            starts, pattern_ids = matcher.find(word_ids)
            text_ids = np.searchsorted(words.offsets, starts, "right") - 1
            in_one_text = starts + matcher.length <= words.offsets[text_ids + 1]
            is_hit[starts[in_one_text, None] + np.arange(matcher.length)] = True
            text_ids, pattern_ids = np.divmod(
                np.unique((text_ids << 32 | pattern_ids)[in_one_text]), 2**32
            )
            posting_counts = offsets[pattern_ids + 1] - offsets[pattern_ids]
            item_indices = postings[ranges(offsets[pattern_ids], posting_counts)]
            text_item_pairs.append(
                np.repeat(text_ids, posting_counts) << 32 | item_indices
            )
        text_ids, item_indices = np.divmod(
            np.unique(np.concatenate(text_item_pairs)), 2**32
        )
        hits = np.flatnonzero(is_hit)
        hit_text_ids = np.searchsorted(words.offsets, hits, "right") - 1
        return {
            "n_words": words.counts,
            "hit_words": to_list_array(
                hits - words.offsets[hit_text_ids], hit_text_ids, len(texts)
            ),
            "item_ids": to_list_array(
                self.item_ids.take(item_indices), text_ids, len(texts)
            ),
        }


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Annotate each document with its n-gram overlap with `benchmark` (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Every
    n-gram of `window` words in an item is searched for. Shorter items must match in full, and
    items with no words are skipped. Adds these columns:

    - `n_words`: the word count, zero for null text;
    - `hit_words` and `n_hit`: the zero-based positions and count of words covered by any match;
    - `item_ids`: the distinct ids of the matched items, as sorted strings; an item with a null
      id contributes hits but is not listed;
    - `contaminated`: whether at least one word, and at least `min_percent` of all words, matched.

    Documents are not shuffled if the benchmark fits in one pass. Each additional pass rereads
    `docs` and materializes only its hits, which are joined back on a hash of the text.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    items_df = benchmark.select(
        col("item_id").cast("string"), whole_text().alias("text")
    ).distinct()
    total_bytes = items_df.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_passes = max(1, math.ceil((total_bytes or 0) / BENCHMARK_BYTES_PER_PASS))

    def build_search(pass_index: int) -> Column:
        shard_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_passes)) == pass_index
        )
        item_ids, texts = (
            column.combine_chunks() for column in shard_df.toArrow().columns
        )
        index = share(
            docs.sparkSession, BenchmarkIndex(item_ids, Texts.of(texts), window)
        )
        schema = "n_words long, hit_words array<int>, item_ids array<string>"
        return make_text_udf(lambda batch: index.value.scan(batch), schema)("text")

    result_df = _search_in_passes(docs, build_search, n_passes)
    n_hit = size("hit_words").cast("long")
    return result_df.withColumns(
        {
            "hit_words": sort_array("hit_words"),
            "item_ids": sort_array(array_distinct(array_compact("item_ids"))),
            "n_hit": n_hit,
            "contaminated": (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words")),
        }
    )


def _search_in_passes(
    docs: DataFrame, build_search: Callable[[int], Column], n_passes: int
) -> DataFrame:
    """Add the fields of `build_search(0)` to `docs` and union in the arrays from later passes."""
    if n_passes == 1:
        return with_struct_fields(docs, build_search(0))
    join_key = xxhash64(whole_text())
    array_cols = ("hit_words", "item_ids")

    def materialize_hits(pass_index: int) -> DataFrame:
        scanned_df = with_struct_fields(
            docs.select(join_key.alias("key"), "text"), build_search(pass_index)
        )
        hits_df = scanned_df.filter(size("hit_words") > 0).select("key", *array_cols)
        return materialize(hits_df.dropDuplicates(["key"]), "benchmark-hits")

    hits_df = union_all([materialize_hits(n) for n in range(1, n_passes)])
    hits_col = unique_column_name(docs, "more")
    hits_agg = struct(*(flatten(collect_list(name)).alias(name) for name in array_cols))
    joined_df = sparse_lookup(
        docs, join_key, hits_df.groupBy("key").agg(hits_agg.alias(hits_col)), hits_df
    )
    merged_cols = {
        name: coalesce(array_union(name, col(hits_col)[name]), name)
        for name in array_cols
    }
    return (
        with_struct_fields(joined_df, build_search(0))
        .withColumns(merged_cols)
        .drop(hits_col)
    )
