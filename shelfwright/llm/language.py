"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfwright.llm.arrays import list_sums, run_offsets
from shelfwright.llm.frames import with_struct_fields
from shelfwright.llm.texts import Columns, Texts, map_texts, share, make_text_udf

UNDETERMINED = "und"
# Upper limit on languages times buckets, which caps the broadcast matrix at 128 MiB.
MAX_WEIGHTS = 2**25
# Small slices keep the n-gram arrays in the CPU cache.
SLICE_BYTES = 2**18
# The 32-bit multiplier for Fibonacci hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Counts the n-grams of 1 to `max_order` lowercased characters in `2**bits` hash buckets.

    Non-letters are treated as spaces, and n-grams containing only spaces are skipped.
    """

    max_order: int = 3
    bits: int = 17

    def counts(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a CSR matrix with one row per text as (row offsets, buckets, counts)."""
        padding = " " * self.max_order
        padded = [f" {text.decode().lower()}{padding}" for text in texts]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        letters = self._letters_only.take(code_points)
        key_type = np.min_scalar_type(len(texts) << self.bits | 1 << 31)
        row_keys = np.arange(len(texts) + 1, dtype=key_type) << self.bits
        rows = np.repeat(row_keys[:-1], [len(text) for text in padded])

        keys = []
        hashes = np.ones_like(letters)
        has_letter = np.zeros(len(letters), bool)
        for offset in range(self.max_order):
            n = len(letters) - offset
            hashes = ((hashes[:n] ^ hashes[:n] >> 15) + letters[offset:]) * _MULTIPLIER
            has_letter = has_letter[:n] | (letters[offset:] != 0)
            in_same_text = rows[:n] == rows[offset:]
            keys.append(
                (rows[:n] | hashes >> (32 - self.bits))[has_letter & in_same_text]
            )
        keys = np.sort(np.concatenate(keys))
        runs = run_offsets(keys)
        keys = keys[runs[:-1]]
        buckets = (keys & (1 << self.bits) - 1).astype(np.int64)
        return np.searchsorted(keys, row_keys), buckets, np.diff(runs)

    @cached_property
    def _letters_only(self) -> np.ndarray:
        """Lookup table that maps letter code points to themselves and all others to zero."""
        code_points = np.arange(0x110000, dtype=np.uint32)
        return code_points * np.strings.isalpha(code_points.view("U1"))


@dataclass(frozen=True)
class LanguageModel:
    """A log prior and a row of bucket log-probabilities for each of the sorted `languages`."""

    hasher: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: Texts) -> Columns:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        offsets, buckets, counts = self.hasher.counts(texts)
        counts = counts.astype(np.float64)
        scores = [
            list_sums(row.take(buckets) * counts, offsets)
            for row in self.log_probabilities
        ]
        log_joint = np.column_stack(scores) + self.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = np.diff(offsets) > 0
        best_idx = np.where(has_letter, log_joint.argmax(axis=1), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED])
        return {"lang_pred": labels.take(best_idx), "score": posterior * has_letter}


def fit_language_model(
    docs: DataFrame, hasher: NgramHasher = NgramHasher(), smoothing: float = 0.1
) -> LanguageModel:
    """Train on rows with a non-null `lang` and a letter in `text`, without deduplicating them.

    Tasks pre-aggregate their counts, so each shuffles at most one row per language and bucket.
    Raises `ValueError` if the number of languages times buckets exceeds `MAX_WEIGHTS`.
    """
    n_buckets = 1 << hasher.bits
    max_langs = MAX_WEIGHTS // n_buckets
    labelled = docs.select(col("lang").cast("string"), "text").dropna()
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(max_langs + 1)
    )
    if len(languages) > max_langs:
        raise ValueError(
            f"more than {max_langs} languages need fewer than {hasher.bits} bits"
        )
    labels = pa.array(languages, pa.string())

    def count_ngrams(texts: Texts, batch: pa.RecordBatch) -> Columns:
        """Return counts by flat matrix index. The last matrix column holds document counts."""
        offsets, buckets, counts = hasher.counts(texts)
        row_starts = pc.index_in(batch["lang"], labels).to_numpy() * (n_buckets + 1)
        sizes = np.diff(offsets)
        doc_cells = row_starts[sizes > 0] + n_buckets
        cells = np.concatenate([np.repeat(row_starts, sizes) + buckets, doc_cells])
        encoded = pa.array(cells).dictionary_encode()
        totals = np.bincount(
            encoded.indices, np.concatenate([counts, np.ones(len(doc_cells))])
        )
        return {"cell": encoded.dictionary, "n": totals.astype(np.int64)}

    partial_counts = map_texts(labelled, count_ngrams, "cell int, n long", SLICE_BYTES)
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros((len(languages), n_buckets + 1))
    matrix.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    nonempty_rows = np.flatnonzero(matrix[:, -1])
    doc_counts = matrix[nonempty_rows, -1]
    counts = matrix[nonempty_rows, :-1] + smoothing
    # Mask unused buckets: they carry no signal and would favour the language with the least data.
    is_used = matrix[:, :-1].any(axis=0)
    log_probabilities = (
        np.log(counts / counts[:, is_used].sum(axis=1, keepdims=True)) * is_used
    )
    return LanguageModel(
        hasher,
        [languages[i] for i in nonempty_rows],
        np.log(doc_counts / doc_counts.sum()),
        log_probabilities.astype(np.float32),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language as `lang_pred` and its posterior probability as `score`.

    Only `text` is read. Ties go to the language that sorts first. The result is `und` with a score
    of 0 if the text is null or has no letters, or if the model is empty.
    """
    broadcast = share(docs.sparkSession, model)
    schema = "lang_pred string, score double"
    predict_udf = make_text_udf(
        lambda texts: broadcast.value.predict(texts), schema, SLICE_BYTES
    )
    return with_struct_fields(docs, predict_udf("text"))
