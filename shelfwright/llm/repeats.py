"""Detect passages duplicated across documents using a sparse suffix array.

For each window of `min_words` words, the minimiser is the n-gram of `anchor_words` words with the
smallest hash. Identical windows share a minimiser, and adjacent windows usually do, so only the
suffixes at those positions need to be indexed. After sorting, adjacent suffixes with a common
prefix form a match, which is extended in both directions until it covers a window.

Each suffix stores only the words of the windows that selected it. Overlapping matches are merged
afterwards, so passage length is unbounded. Words are split on ASCII whitespace and compared by
32-bit hashes; minimisers are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from shelfwright.llm.arrays import (
    GOLDEN_RATIO_64,
    ranges,
    row_hashes,
    run_offsets,
    mix64,
)
from shelfwright.llm.frames import let, unique_column_name
from shelfwright.llm.texts import Columns, Texts, Words, map_texts
from shelfwright.operators.joins import lookup
from shelfwright.scratch import materialize

# The text hash disambiguates rows with the same doc_id.
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_LOCATION_SCHEMA = "anchor long, doc_id long, text_hash int, position int"
_WINDOW_SCHEMA = "doc_id long, text_hash int, first int, last int, is_first boolean"
_WINDOW_SCHEMA += ", open_window long, last_doc_id long"


@dataclass(frozen=True)
class SparseSuffixes:
    """Kernels for extracting suffixes at minimisers and comparing them in sorted order."""

    min_words: int
    anchor_words: int

    @property
    def reach(self) -> int:
        """Number of words in a window, excluding its minimiser."""
        return self.min_words - self.anchor_words

    def places(self, texts: Texts, batch: pa.RecordBatch) -> Columns:
        """Return the hash and location of every minimiser."""
        words = texts.words()
        anchors, positions, _, _ = self._minimisers(words, words.hashes())
        return _location_columns(anchors, positions, words, batch)

    def suffixes(self, texts: Texts, batch: pa.RecordBatch) -> Columns:
        """Return the minimisers not listed in `unique`, with their `before` and `after` context.

        Both contexts are ordered outward from the minimiser and zero-padded.
        """
        words = texts.words()
        hashes = words.hashes()
        minimisers = self._minimisers(words, hashes)
        n_unique = batch["unique"].value_lengths().fill_null(0).to_numpy()
        mask = np.ones(len(words), bool)
        mask[
            batch["unique"].flatten().to_numpy() + words.offsets[:-1].repeat(n_unique)
        ] = False
        anchors, positions, first, last = (
            values[mask[minimisers[1]]] for values in minimisers
        )
        codes = np.maximum(hashes.astype(np.uint32), 1)
        steps = np.arange(self.reach)

        def pack_context(indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
            matrix = codes.take(indices, mode="clip") * (steps < lengths[:, None])
            return Texts(
                matrix.tobytes(), np.arange(len(matrix) + 1) * 4 * self.reach
            ).to_arrow()

        before = pack_context(positions[:, None] - 1 - steps, positions - first)
        after = pack_context(
            positions[:, None] + self.anchor_words + steps,
            self.reach - positions + last,
        )
        return _location_columns(anchors, positions, words, batch) | {
            "before": before,
            "after": after,
        }

    def compare(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the start-position ranges of repeated windows in a batch of sorted suffixes.

        Suffixes share a window with `left` words before the minimiser if they match on that many
        words to the left and on the rest of the window to the right. The first and last minimiser
        may continue in other batches, so the earliest occurrences of their windows in this batch
        are marked open: whether they are repeated, and globally first, is resolved later.
        """
        anchors = batch["anchor"].to_numpy()
        doc_ids = batch["doc_id"].to_numpy()
        before, after = (
            np.frombuffer(Texts.of(batch[side]).data, np.uint32).reshape(
                len(batch), self.reach
            )
            for side in ("before", "after")
        )
        n_before = np.count_nonzero(before, axis=1)
        n_after = np.count_nonzero(after, axis=1)
        left_order = np.lexsort([*before.T[::-1], anchors])
        right_lcp = _common_prefix_lengths(anchors, after)
        left_lcp = _common_prefix_lengths(anchors[left_order], before[left_order])
        left_ranks = np.argsort(left_order)
        at_boundary = (anchors == anchors[0]) | (anchors == anchors[-1])

        is_first, is_duplicate = np.zeros((2, len(batch), self.reach + 1), bool)
        open_windows = []
        for left in range(self.reach + 1):
            right = self.reach - left
            rows = np.flatnonzero((n_before >= left) & (n_after >= right))
            right_runs = np.cumsum(right_lcp < right)[rows]
            left_runs = np.cumsum(left_lcp < left)[left_ranks[rows]]
            min_ids, max_ids = _min_max_by_key(
                right_runs << 32 | left_runs, doc_ids[rows]
            )
            is_earliest = doc_ids[rows] == min_ids
            is_open = is_earliest & at_boundary[rows]
            is_duplicate[rows, left] = ~is_earliest
            is_first[rows, left] = is_earliest & (min_ids != max_ids) & ~is_open
            rows = rows[is_open]
            window = [
                before[rows, :left],
                anchors[rows, None].view(np.uint64),
                after[rows, :right],
            ]
            digests = row_hashes(mix64(np.hstack(window))).view(np.int64)
            open_windows.append(
                (rows, np.full(len(rows), left), digests, max_ids[is_open])
            )

        for mask, first_flag in ((is_first, True), (is_duplicate, False)):
            rows, offsets = np.nonzero(
                np.diff(mask, axis=1, prepend=False, append=False)
            )
            yield _window_runs(
                batch, rows[::2], offsets[1::2] - 1, offsets[::2], first_flag
            )
        rows, offsets, digests, max_ids = map(np.concatenate, zip(*open_windows))
        yield _window_runs(batch, rows, offsets, offsets, True, digests, max_ids)

    def _minimisers(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each minimiser's hash, position, and first and last window start."""
        ngrams = np.zeros(max(len(hashes) - self.anchor_words + 1, 0), np.uint64)
        for i in range(self.anchor_words):
            ngrams = ngrams * GOLDEN_RATIO_64 + hashes[i : i + len(ngrams)]
        ngrams = mix64(ngrams)
        # Store the position in the low 32 bits so that ties go to the leftmost n-gram.
        minima = ngrams >> 32 << 32 | np.arange(len(ngrams), dtype=np.uint64)
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        windows = ranges(
            words.offsets[:-1], np.maximum(words.counts - self.min_words + 1, 0)
        )
        min_positions = minima[windows].astype(np.uint32).astype(np.int64)
        runs = run_offsets(min_positions)
        positions = min_positions[runs[:-1]]
        return (
            ngrams[positions].view(np.int64),
            positions,
            windows[runs[:-1]],
            windows[runs[1:] - 1],
        )


def find_repeated_spans(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 16
) -> DataFrame:
    """Find spans covered by passages of at least `min_words` words shared with another document.

    Returns (`doc_id`, `text_hash`, `start_word`, `end_word`, `is_first`), with zero-based,
    end-exclusive word offsets. `is_first` is true if no document with a lower id contains the
    passages; such a span may overlap a duplicate span. Documents without repeats, including null
    and short texts, produce no rows. Rows with the same id count as one document rather than as
    duplicates, and rows with a null id are ignored. `anchor_words` only affects performance.
    """
    if not 0 < anchor_words < min_words:
        raise ValueError("an anchor must be shorter than a passage, and not empty")
    matcher = SparseSuffixes(min_words, anchor_words)
    docs = docs.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long"), F.hash("text").alias("text_hash"), "text"
    )

    # Most minimisers occur only once. Count them first to avoid shuffling their context.
    locations = map_texts(docs, matcher.places, _LOCATION_SCHEMA)
    location_aggs = (F.min(name).alias(name) for name in (*_DOCUMENT_KEY, "position"))
    unique = (
        locations.groupBy("anchor")
        .agg(count("*").alias("n"), *location_aggs)
        .filter("n = 1")
    )
    unique = unique.groupBy(_DOCUMENT_KEY).agg(collect_list("position").alias("unique"))
    schema = f"{_LOCATION_SCHEMA}, before binary, after binary"
    suffixes = map_texts(
        docs.join(unique, _DOCUMENT_KEY, "left"), matcher.suffixes, schema
    )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from matcher.compare(batch)

    # Include the location in the partition key to avoid skew from very common passages.
    prefix = substring("after", 1, 16)
    sorted_suffixes = suffixes.repartitionByRange(
        "anchor", prefix, "doc_id", "position"
    )
    sorted_suffixes = sorted_suffixes.sortWithinPartitions("anchor", "after")
    windows = materialize(
        sorted_suffixes.mapInArrow(compare_batches, _WINDOW_SCHEMA), "repeated-windows"
    )
    return _merge_overlapping_windows(_resolve_open_windows(windows), min_words)


def remove_repeats(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the words in duplicate `spans`, and their trailing whitespace, from `docs`.

    All rows are kept, even if their text becomes empty. Texts with no such spans are unchanged.
    """
    hash_col = unique_column_name(docs, "text_hash")
    spans_col = unique_column_name(docs, "cuts")
    sorted_spans = sort_array(collect_list(struct("start_word", "end_word")))
    duplicates = spans.filter(~col("is_first")).groupBy(_DOCUMENT_KEY).agg(sorted_spans)
    annotated = docs.withColumn(hash_col, F.hash("text"))
    annotated = annotated.join(
        duplicates.toDF("doc_id", hash_col, spans_col), ["doc_id", hash_col], "left"
    )

    def remove_spans(words: Column) -> Column:
        starts = array_prepend(col(spans_col)["end_word"], 0)
        ends = array_append(col(spans_col)["start_word"], size(words))
        parts = zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return concat(
            regexp_extract("text", r"^\s*", 0), array_join(flatten(parts), "")
        )

    deduplicated = let(regexp_extract_all("text", lit(r"\S+\s*"), 0), remove_spans)
    text = when(isnull(spans_col), col("text")).otherwise(deduplicated)
    return annotated.withColumn("text", text).drop(hash_col, spans_col)


def _location_columns(
    anchors: np.ndarray, positions: np.ndarray, words: Words, batch: pa.RecordBatch
) -> dict:
    doc_indices = np.searchsorted(words.offsets, positions, "right") - 1
    doc_keys = {name: batch[name].take(doc_indices) for name in _DOCUMENT_KEY}
    return {
        "anchor": anchors,
        **doc_keys,
        "position": positions - words.offsets[doc_indices],
    }


def _common_prefix_lengths(anchors: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row.

    The value is -1 for the first row and wherever the minimisers differ.
    """
    lengths = np.logical_and.accumulate(words[1:] == words[:-1], axis=1).sum(axis=1)
    return np.concatenate([[-1], np.where(anchors[1:] == anchors[:-1], lengths, -1)])


def _min_max_by_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each row, the minimum and maximum value among rows with the same key."""
    order = np.argsort(keys)
    runs = run_offsets(keys[order])
    bounds = np.empty((2, len(keys)), values.dtype)
    for row, ufunc in zip(bounds, (np.minimum, np.maximum)):
        row[order] = ufunc.reduceat(values[order], runs[:-1]).repeat(np.diff(runs))
    return bounds


def _window_runs(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    max_left: np.ndarray,
    min_left: np.ndarray,
    is_first: bool,
    open_window: np.ndarray | None = None,
    last_doc_id: np.ndarray | None = None,
) -> pa.RecordBatch:
    positions = batch["position"].to_numpy()[rows]
    nulls = pa.nulls(len(rows), pa.int64())
    return pa.record_batch(
        {
            **{name: batch[name].take(rows) for name in _DOCUMENT_KEY},
            "first": (positions - max_left).astype(np.int32),
            "last": (positions - min_left).astype(np.int32),
            "is_first": np.full(len(rows), is_first),
            "open_window": nulls if open_window is None else open_window,
            "last_doc_id": nulls if last_doc_id is None else last_doc_id,
        }
    )


def _resolve_open_windows(windows: DataFrame) -> DataFrame:
    """Resolve windows left open at batch boundaries by aggregating across all batches."""
    unresolved = windows.filter(isnotnull("open_window"))
    id_bounds = F.min("doc_id").alias("least"), F.max("last_doc_id").alias("greatest")
    repeated = (
        unresolved.groupBy("open_window").agg(*id_bounds).filter("least != greatest")
    )
    resolved = lookup(
        unresolved, materialize(repeated, "open-windows"), "open_window", "inner"
    )
    resolved = resolved.withColumn("is_first", col("doc_id") == col("least"))
    return windows.filter(isnull("open_window")).union(resolved.select(windows.columns))


def _merge_overlapping_windows(windows: DataFrame, min_words: int) -> DataFrame:
    by_start = Window.partitionBy(*_DOCUMENT_KEY, "is_first").orderBy("first")
    prev_end = (
        F.max("last").over(by_start.rangeBetween(Window.unboundedPreceding, -1))
        + min_words
    )
    is_new_span = coalesce(col("first") > prev_end, lit(True)).cast("int")
    with_span_ids = windows.withColumn("span", F.sum(is_new_span).over(by_start))
    spans = with_span_ids.groupBy(*_DOCUMENT_KEY, "is_first", "span").agg(
        F.min("first").alias("start_word"),
        (F.max("last") + min_words).alias("end_word"),
    )
    return spans.select(*_DOCUMENT_KEY, "start_word", "end_word", "is_first")
