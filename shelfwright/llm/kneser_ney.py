"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) in a sharded table.

The model is stored as one weight per n-gram, such that a text's log-probability is the sum of the
weights of all its n-grams of every order. Each weight is the log ratio of the n-gram's interpolated
probability to its back-off term, plus its log back-off weight as the next token's context. All
n-grams that end at the same position share their last two tokens, which form the shard key.

An out-of-vocabulary (OOV) word is scored in two steps: the n-gram model predicts its word shape
token, then a spelling model trained on the rare words of the training text predicts its bytes.

An n-gram is packed into a long with 20 bits per token, with the last token in the lowest bits.
"""

import math
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exp,
    explode,
    least,
    lit,
    log,
    log1p,
    octet_length,
    rint,
    sequence,
    shiftright,
    spark_partition_id,
)

from shelfwright.llm.arrays import (
    find_sorted,
    list_sums,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
)
from shelfwright.llm.spelling import WEIGHT_UNIT, SpellingModel
from shelfwright.llm.texts import Columns, Texts, map_texts, share
from shelfwright.operators.projection import union_all
from shelfwright.scratch import materialize

TOKEN_BITS = 20
MAX_ORDER = 3
# Id 0 is padding before the start of a text. Vocabulary ids follow the special tokens.
START, END, UNKNOWN, FIRST_WORD = 1, 2, 3, 4
# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

MIN_SHARDS = 16
GRAMS_PER_SHARD = 1_000_000
# One task joins a shard with the n-grams of about this much text.
TEXT_BYTES_PER_JOIN = 2**25
# Limits a slice to 2**16 rows, so a row index and an n-gram index can be packed into one long.
SLICE_BYTES = 2**22

_CHARACTER_CLASS = np.arange(256, dtype=np.uint8)
_CHARACTER_CLASS[ord("0") : ord("9") + 1] = ord("0")
_CHARACTER_CLASS[ord("A") : ord("Z") + 1] = ord("A")
_CHARACTER_CLASS[ord("a") : ord("z") + 1] = _CHARACTER_CLASS[0x80:] = ord("a")


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words, plus the frequent word shapes used as fallback tokens for OOV words.

    Words are split on whitespace and keep their case and punctuation. A word maps to `UNKNOWN` if
    both it and its shape are rare, or from its third consecutive occurrence onwards.
    """

    tokens: pa.Array

    @property
    def n_ids(self) -> int:
        return FIRST_WORD + len(self.tokens)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, Texts, np.ndarray]:
        """Encode texts as token ids, wrapping each text in `START` and `END`.

        Returns the ids, each text's offset, the distinct words, and for each token the index of
        the distinct word to score with the spelling model, or -1 if there is none.
        """
        words = texts.words()
        spellings, word_idx = words.distinct()
        by_word, by_shape = (
            pc.index_in(a, self.tokens) for a in (spellings, _word_shapes(spellings))
        )
        vocab_idx = pc.coalesce(by_word, by_shape)
        word_ids = (vocab_idx.fill_null(UNKNOWN - FIRST_WORD).to_numpy() + FIRST_WORD)[
            word_idx
        ]
        is_repeat = (word_idx[1:] == word_idx[:-1]) & (
            words.owners[1:] == words.owners[:-1]
        )
        word_ids[2:][is_repeat[1:] & is_repeat[:-1]] = UNKNOWN

        offsets = lengths_to_offsets(words.counts + 2)
        ids = np.full(offsets[-1], END, np.int64)
        ids[offsets[:-1]] = START
        positions = np.arange(len(words)) + 2 * words.owners + 1
        ids[positions] = word_ids

        is_oov = by_word.fill_null(-1).to_numpy() < 0
        oov_idx = np.full(len(ids), -1, np.int32)
        oov_idx[positions] = np.where(
            is_oov[word_idx] | (word_ids == UNKNOWN), word_idx, -1
        )
        return ids, offsets, Texts.of(spellings), oov_idx


@dataclass(frozen=True)
class KneserNey:
    """Unigram weights, a (`gram`, `weight`) table of higher-order n-grams, and a spelling model."""

    vocabulary: Vocabulary
    order: int
    token_weights: np.ndarray
    gram_weights: DataFrame
    spelling: SpellingModel

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        order: int = 3,
        vocabulary_size: int | None = None,
        min_count: int = 5,
    ) -> "KneserNey":
        """Train on the `text` column, which is scanned twice. Empty input gives a uniform model.

        The vocabulary holds every word and shape that occurs at least `min_count` times, capped at
        `vocabulary_size` if given. The spelling model is trained on the remaining distinct words.
        """
        if not 2 <= order <= MAX_ORDER:
            raise ValueError("the order must be 2 or 3")
        train_df = train_df.select("text")
        token_counts = materialize(_token_counts(train_df), "token-counts")
        frequent = token_counts.filter(col("n") >= min_count)
        if vocabulary_size is not None:
            frequent = frequent.orderBy(desc("n"), "token").limit(vocabulary_size)
        vocabulary = _collect_vocabulary(frequent)
        oov_words = token_counts.filter("is_word").join(frequent, "token", "anti")
        spelling = SpellingModel.fit(
            oov_words.select(col("token").cast("string").alias("text"))
        )

        def count_ngrams(texts: Texts, _: pa.RecordBatch) -> Columns:
            grams, n = np.unique(
                _encode_ngrams(vocabulary.encode(texts)[0], order), return_counts=True
            )
            return {"gram": grams, "n": n}

        raw_counts = (
            map_texts(train_df, count_ngrams, "gram long, n long")
            .groupBy("gram")
            .sum("n")
        )
        counts = materialize(
            _adjusted_counts(raw_counts.toDF("gram", "n"), order), "gram-counts"
        )
        uniform_prob = 1 / (vocabulary.n_ids - END)
        weights = materialize(
            _compute_ngram_weights(counts, order, uniform_prob), "gram-weights"
        )

        is_unigram = col("gram") < 2**TOKEN_BITS
        unigram_weights = np.zeros(vocabulary.n_ids, np.int64)
        for token, weight in weights.filter(is_unigram).collect():
            unigram_weights[token] = weight
        uniform_weight = round(math.log(uniform_prob) / WEIGHT_UNIT)
        # Id 0 is every token's empty context. START is added to END, as each occurs once per text.
        token_weights = unigram_weights + unigram_weights[0] + uniform_weight
        token_weights[END] += unigram_weights[START]
        # Rare shapes and repeats share UNKNOWN, so divide its probability by the vocabulary size.
        token_weights[UNKNOWN] += uniform_weight
        return cls(
            vocabulary, order, token_weights, weights.filter(~is_unigram), spelling
        )

    def perplexities(self, df: DataFrame) -> DataFrame:
        """Return (`key`, `n_tokens`, `perplexity`, `oddest_word`), scoring `text` per long `key`.

        Each word and each end of text counts as a token. The perplexity includes spelling costs,
        and `oddest_word` is the highest spelling cost in nats. Each task sorts its n-grams,
        compresses them by shard to a few bytes each, and shuffles them to join with that model
        shard. Shards are replicated as needed to bound the size of each join.
        """
        order = self.order
        token_weights = self.token_weights
        broadcast = share(df.sparkSession, (self.vocabulary, self.spelling))
        n_shards = max(
            MIN_SHARDS, math.ceil(self.gram_weights.count() / GRAMS_PER_SHARD)
        )
        n_bytes = df.agg(F.sum(octet_length("text"))).first()[0] or 0
        n_replicas = n_bytes // (n_shards * TEXT_BYTES_PER_JOIN) + 1

        def build_requests(texts: Texts, batch: pa.RecordBatch) -> Columns:
            vocabulary, spelling = broadcast.value
            ids, offsets, spellings, oov_idx = vocabulary.encode(texts)
            costs = np.append(-spelling.weigh(spellings), 0)[oov_idx]
            cost_stats = list_sums(costs, offsets), np.maximum.reduceat(
                costs, offsets[:-1]
            )

            grams = _encode_ngrams(ids, order)
            row_idx = offsets_to_parent_indices(offsets)[ids != START]
            shard_ids = _shard(grams, n_shards).astype(np.uint16)
            sort_idx = np.argsort(shard_ids, kind="stable")
            runs = run_offsets(shard_ids[sort_idx])
            packed = [
                _pack_occurrences(grams[idx], row_idx[idx])
                for idx in np.split(sort_idx, runs[1:-1])
            ]
            return {
                "shard": shard_ids[sort_idx[runs[:-1]]],
                "keys": [batch["key"].to_numpy().tobytes()] * len(packed),
                "grams": [distinct for distinct, _ in packed],
                "entries": [entries for _, entries in packed],
                # Send spelling costs to one shard only to avoid double counting.
                "spellings": [np.array(cost_stats).tobytes()]
                + [None] * (len(packed) - 1),
            }

        def score_requests(requests: pa.Table, shard: pa.Table) -> pa.Table:
            return _join_shard(requests, shard, token_weights, order)

        schema = "shard long, keys binary, grams array<binary>, entries array<binary>, spellings binary"
        requests = map_texts(
            df.select("key", "text"), build_requests, schema, SLICE_BYTES
        )
        requests = requests.withColumn("copy", spark_partition_id() % n_replicas)
        shards = self.gram_weights.select(
            "*",
            _shard(col("gram"), n_shards).alias("shard"),
            explode(sequence(lit(0), lit(n_replicas - 1))).alias("copy"),
        )
        cogrouped = requests.groupBy("shard", "copy").cogroup(
            shards.groupBy("shard", "copy")
        )
        sums = cogrouped.applyInArrow(
            score_requests, "key long, weight long, n long, oddest long"
        )
        mean_weight = F.sum(col("weight").cast("double")) / F.sum("n")
        # Cap the perplexity, which would overflow for a text of one very long word.
        perplexity = least(exp(-mean_weight * WEIGHT_UNIT), lit(sys.float_info.max))
        max_cost = (F.max("oddest") * WEIGHT_UNIT).alias("oddest_word")
        n_tokens = F.sum("n").alias("n_tokens")
        return sums.groupBy("key").agg(
            n_tokens, perplexity.alias("perplexity"), max_cost
        )


def _word_shapes(spellings: pa.Array) -> pa.Array:
    """Encode each word's shape in six bytes.

    A shape is a space, the classes of the first, middle and last two bytes, and a length bucket.
    """
    words = Texts.of(spellings)
    first = words.offsets[:-1]
    last = words.offsets[1:] - 1
    positions = np.column_stack(
        [first, (first + last) // 2, np.maximum(first, last - 1), last]
    )
    shapes = np.full((len(words), 6), ord(" "), np.uint8)
    shapes[:, 1:5] = _CHARACTER_CLASS[words.codes[positions]]
    shapes[:, 5] = ord("0") + np.minimum((last - first) // 4, 5)
    return Texts(shapes.tobytes(), np.arange(len(words) + 1) * 6).to_arrow()


def _token_counts(train_df: DataFrame) -> DataFrame:
    def count_tokens(texts: Texts, _: pa.RecordBatch) -> Columns:
        spellings, word_idx = texts.words().distinct()
        return {
            "token": pa.concat_arrays([spellings, _word_shapes(spellings)]),
            "is_word": np.repeat([True, False], len(spellings)),
            "n": np.tile(np.bincount(word_idx), 2),
        }

    partial_counts = map_texts(
        train_df, count_tokens, "token binary, is_word boolean, n long"
    )
    return partial_counts.groupBy("token", "is_word").agg(F.sum("n").alias("n"))


def _collect_vocabulary(frequent: DataFrame) -> Vocabulary:
    if frequent.count() > 2**TOKEN_BITS - FIRST_WORD:
        raise ValueError(f"token ids must fit into {TOKEN_BITS} bits; raise min_count")
    tokens = frequent.toArrow().sort_by([("n", "descending"), ("token", "ascending")])[
        "token"
    ]
    return Vocabulary(tokens.combine_chunks().cast(pa.large_binary()))


def _encode_ngrams(ids: np.ndarray, order: int) -> np.ndarray:
    """Return the longest n-gram that ends at each predicted token."""
    is_predicted, grams = ids != START, ids
    for _ in range(order - 1):
        grams = ids | (np.roll(grams, 1) << TOKEN_BITS) * is_predicted
    return grams[is_predicted]


def _suffix(gram, order: int):
    return gram % 2 ** (TOKEN_BITS * order)


def _shard(gram, n_shards: int):
    """Map a column or array of n-grams to shard ids by a Lehmer hash of the last two tokens."""
    return _suffix(gram, 2) % (2**31 - 1) * 1_583_458_089 % (2**31 - 1) % n_shards


def _adjusted_counts(raw_counts: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the longest n-grams and continuation counts for their suffixes."""
    has_token = [
        (col("gram") >= 2 ** (TOKEN_BITS * n)).cast("int") for n in range(order)
    ]
    levels = [raw_counts.withColumn("order", sum(has_token))]
    for length in range(order, 1, -1):
        grams = union_all(levels).filter(col("order") == length)
        suffixes = grams.groupBy(_suffix(col("gram"), length - 1).alias("gram"))
        levels.append(
            suffixes.agg(F.count("n").alias("n"), lit(length - 1).alias("order"))
        )
    return union_all(levels)


def _discount(counts: DataFrame, order: int) -> Column:
    """Return the discount for each row's count, estimated per order from the counts of counts."""
    histogram = counts.filter("n <= 4").groupBy("order", "n").count().collect()
    table = []
    for level in range(1, order + 1):
        freqs = {
            n: n_grams for gram_order, n, n_grams in histogram if gram_order == level
        }
        discounts = FALLBACK_DISCOUNTS
        if len(freqs) == 4:
            y = freqs[1] / (freqs[1] + 2 * freqs[2])
            estimated = [n - (n + 1) * y * freqs[n + 1] / freqs[n] for n in (1, 2, 3)]
            discounts = estimated if min(estimated) > 0 else discounts
        table += discounts
    return lit(table)[((col("order") - 1) * 3 + least("n", lit(3)) - 1).cast("int")]


def _compute_ngram_weights(
    counts: DataFrame, order: int, uniform_prob: float
) -> DataFrame:
    """Compute the fixed-point weight of each n-gram from the adjusted counts.

    Key skew is bounded because no context or suffix has more n-grams than there are token ids.
    """
    context = shiftright("gram", TOKEN_BITS)
    context_window = Window.partitionBy(context)
    discount = _discount(counts, order)
    total = F.sum("n").over(context_window)
    probs = counts.select(
        "gram",
        "order",
        ((col("n") - discount) / total).alias("own"),
        (F.sum(discount).over(context_window) / total).alias("backoff"),
    )
    terms = [
        probs.groupBy(context.alias("gram")).agg(log(F.max("backoff")).alias("term"))
    ]
    level = probs.filter("order = 1").withColumn("lower", lit(uniform_prob))
    for length in range(1, order + 1):
        backoff_prob = col("backoff") * col("lower")
        terms.append(
            level.select("gram", log1p(col("own") / backoff_prob).alias("term"))
        )
        lower = level.select("gram", col("own") + backoff_prob).toDF("suffix", "lower")
        higher = probs.filter(col("order") == length + 1)
        level = higher.withColumn("suffix", _suffix(col("gram"), length)).join(
            lower, "suffix"
        )
    weight = F.sum(rint(col("term") / WEIGHT_UNIT).cast("long"))
    return union_all(terms).groupBy("gram").agg(weight.alias("weight"))


def _pack_occurrences(
    grams: np.ndarray, row_idx: np.ndarray
) -> tuple[list[bytes], list[bytes]]:
    """Pack the distinct n-grams, and each occurrence as `gram_idx << 16 | row_idx`."""
    distinct, gram_idx = np.unique(grams, return_inverse=True)
    return _pack(distinct.view(np.uint64)), _pack(
        np.sort(gram_idx << 16 | row_idx).view(np.uint64)
    )


def _pack(sorted_values: np.ndarray) -> list[bytes]:
    """Delta-encode sorted values and return their count followed by zstd-compressed byte planes."""
    planes = (
        np.diff(sorted_values, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T
    )
    compressed = [
        pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes
    ]
    return [len(sorted_values).to_bytes(4), *compressed]


def _unpack(packed: list[bytes]) -> np.ndarray:
    count = int.from_bytes(packed[0])
    planes = [
        np.frombuffer(pa.decompress(plane, count, "zstd"), np.uint8)
        for plane in packed[1:]
    ]
    return np.cumsum(np.column_stack(planes).view(np.uint64))


def _join_shard(
    requests: pa.Table, shard: pa.Table, token_weights: np.ndarray, order: int
) -> pa.Table:
    """Return each document's total weight, token count and maximum spelling cost for one shard."""
    shard = shard.sort_by("gram")
    shard_grams = shard["gram"].to_numpy()
    weights = np.append(shard["weight"].to_numpy(), 0)
    sums = [np.zeros((4, 0), np.int64)]
    for request in zip(
        *requests.select(["keys", "grams", "entries", "spellings"]).columns
    ):
        keys, grams, entries, costs = (field.as_py() for field in request)
        keys = np.frombuffer(keys, np.int64)
        grams = _unpack(grams).view(np.int64)
        entries = _unpack(entries).view(np.int64)
        totals = token_weights[_suffix(grams, 1)]
        for length in range(2, order + 1):
            long_enough = grams >= 2 ** (TOKEN_BITS * (length - 1))
            totals += (
                weights[find_sorted(shard_grams, _suffix(grams, length))] * long_enough
            )
        totals, row_idx = totals[entries >> 16], entries.astype(np.uint16)
        weight, n = (
            np.bincount(row_idx, values, len(keys)) for values in (totals, None)
        )
        cost, max_cost = np.frombuffer(
            costs or bytes(2 * keys.nbytes), np.int64
        ).reshape(2, -1)
        doc_stats = np.array([keys, weight.astype(np.int64) - cost, n, max_cost])
        sums.append(doc_stats[:, (n > 0) | (cost > 0)])
    return pa.table(list(np.hstack(sums)), ["key", "weight", "n", "oddest"])
