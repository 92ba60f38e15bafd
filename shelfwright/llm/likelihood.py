"""Score documents by their marginal probability under a unigram model of subword pieces.

Each text is split on ASCII whitespace and followed by an end token. Words have A-Z lowercased and
are prefixed with a space. Pieces never cross word boundaries, so a text's lattice is a chain of
word lattices, and each distinct word in the corpus is scored only once.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    signum,
    xxhash64,
)

from shelfwright.llm.arrays import to_list_array, find_sorted, list_sums
from shelfwright.llm.frames import with_struct_fields
from shelfwright.llm.lattice import UnigramModel
from shelfwright.llm.texts import Columns, Texts, map_texts, share, make_text_udf
from shelfwright.scratch import materialize

# Words with a relative frequency above 1 / MAX_FREQUENT_WORDS are broadcast, giving fewer than this
# many 32-byte entries. The rest are joined, and are too rare to cause key skew.
MAX_FREQUENT_WORDS = 2**21
# Weight of the initial scores as a prior, expressed as a pseudo-count of pieces.
PRIOR_PIECES = 10_000
TEXT_SLICE_BYTES = 2**22
WORD_SLICE_BYTES = 2**19

_WORD_SCORES = ("known", "log_count", "log_likelihood")


def score_documents(
    docs: DataFrame, model: UnigramModel, is_training: Column, n_passes: int = 1
) -> DataFrame:
    """Score every row of `docs`, training on the rows where `is_training` is true.

    The vocabulary is fixed. Its scores are adapted to all training words by `n_passes` of
    expectation maximisation, or used as given if that is 0. Besides `doc_id`, the columns are:

    - `score`: the log10 probability of the text, summed over all its segmentations;
    - `base_score`: a baseline score from a word-level unigram model with add-one smoothing;
    - `n_tokens`, `n_known`: the token count (words plus end token), and how many occur in training;
    - `train_tokens`: the total token count of the training texts.

    A null or blank text is a single end token. Rows are not deduplicated, and ids may be null.
    Words are matched by a 64-bit hash.
    """
    docs = docs.select(
        "doc_id", "text", is_training.eqNullSafe(True).alias("is_training")
    )
    words = materialize(_count_words(docs), "word-counts")
    n_train_docs = docs.filter("is_training").count()
    aggregates = F.sum("n_all"), F.sum("n_training"), count_if(col("n_training") > 0)
    n_words, n_train_words, n_distinct = (
        n or 0 for n in words.agg(*aggregates).first()
    )

    model, n_pieces = adapt_unigram_model(model, words, n_passes)
    end_prob = (n_train_docs + 1) / (max(n_pieces, n_train_words) + n_train_docs + 2)
    scored = _score_words(
        words, UnigramModel(model.spellings, model.scores + math.log1p(-end_prob))
    )
    totals = _sum_word_scores(
        docs, materialize(scored, "word-scores"), n_words / MAX_FREQUENT_WORDS
    )

    n_tokens = col("n_words") + 1
    train_tokens = n_train_words + n_train_docs
    log_total = math.log10(train_tokens + n_distinct + bool(n_train_docs) + 1)
    return totals.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("known") + int(n_train_docs > 0)).cast("long").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("log_count") + math.log10(n_train_docs + 1) - n_tokens * log_total).alias(
            "base_score"
        ),
        (col("log_likelihood") / math.log(10) + math.log10(end_prob)).alias("score"),
    )


def adapt_unigram_model(
    model: UnigramModel, words: DataFrame, n_passes: int
) -> tuple[UnigramModel, float]:
    """Run EM on (`word`, `n_training`) and return the model and the expected total piece count."""
    prior = PRIOR_PIECES * np.exp(model.scores)
    counts = np.zeros(len(model.scores))
    train_df = words.filter("n_training > 0").select(
        _with_leading_space("word").alias("text"), "n_training"
    )
    for _ in range(n_passes):
        counts = _expected_counts(train_df, model)
        model = UnigramModel(
            model.spellings, np.log((counts + prior) / (counts.sum() + PRIOR_PIECES))
        )
    return model, counts.sum()


def _with_leading_space(col_name: str) -> Column:
    return concat(lit(" "), col_name)


def _count_words(docs: DataFrame) -> DataFrame:
    def count_batch(texts: Texts, batch: pa.RecordBatch) -> Columns:
        words = texts.ascii_lower().words()
        spellings, word_idx = words.distinct()
        in_training = np.repeat(np.asarray(batch["is_training"]), words.counts)
        n_training = np.bincount(word_idx[in_training], minlength=len(spellings))
        return {
            "word": spellings,
            "n_all": np.bincount(word_idx),
            "n_training": n_training,
        }

    schema = "word string, n_all long, n_training long"
    partial = map_texts(
        docs.select("text", "is_training"), count_batch, schema, TEXT_SLICE_BYTES
    )
    return partial.groupBy("word").sum("n_all", "n_training").toDF(*partial.columns)


def _expected_counts(train_df: DataFrame, model: UnigramModel) -> np.ndarray:
    broadcast = share(train_df.sparkSession, model)

    def count_batch(words: Texts, batch: pa.RecordBatch) -> Columns:
        counts = broadcast.value.expected_counts(words, batch["n_training"].to_numpy())
        return {"piece": np.flatnonzero(counts), "n": counts[counts != 0]}

    partial = map_texts(train_df, count_batch, "piece int, n double", WORD_SLICE_BYTES)
    piece_ids, totals = partial.groupBy("piece").sum("n").toArrow().columns
    return np.bincount(piece_ids.to_numpy(), totals.to_numpy(), len(model.spellings))


def _score_words(words: DataFrame, model: UnigramModel) -> DataFrame:
    broadcast = share(words.sparkSession, model)

    def score_batch(texts: Texts) -> Columns:
        return {"total": broadcast.value.log_likelihoods(texts)}

    score_udf = make_text_udf(score_batch, "total double", WORD_SLICE_BYTES)
    return words.select(
        xxhash64("word").alias("word"),
        "n_all",
        signum("n_training").alias("known"),
        log10(col("n_training") + 1).alias("log_count"),
        score_udf(_with_leading_space("word"))["total"].alias("log_likelihood"),
    )


def _sum_word_scores(
    docs: DataFrame, words: DataFrame, max_rare_count: float
) -> DataFrame:
    """Return each document's `n_words` and the sums of its word scores."""
    is_frequent = col("n_all") > max_rare_count
    frequent = (
        words.filter(is_frequent)
        .select("word", *_WORD_SCORES)
        .toArrow()
        .sort_by("word")
    )
    hashes, *scores = (column.to_numpy() for column in frequent.columns)
    broadcast = share(
        docs.sparkSession, (hashes, [np.append(column, 0.0) for column in scores])
    )

    def sum_frequent(texts: Texts) -> Columns:
        frequent_hashes, columns = broadcast.value
        tokens = texts.ascii_lower().words()
        spellings, word_idx = tokens.distinct()
        keys = Texts.of(spellings).hashes().view(np.int64)
        lookup_idx = find_sorted(frequent_hashes, keys)[word_idx]
        rare_idx = np.flatnonzero(lookup_idx < 0)
        return {
            "n_words": tokens.counts,
            "rare": to_list_array(
                keys[word_idx[rare_idx]], tokens.owners[rare_idx], len(texts)
            ),
            **{
                n: list_sums(c[lookup_idx], tokens.offsets)
                for n, c in zip(_WORD_SCORES, columns)
            },
        }

    schema = ", ".join(
        ["n_words long, rare array<long>", *(f"{n} double" for n in _WORD_SCORES)]
    )
    partial = with_struct_fields(
        docs, make_text_udf(sum_frequent, schema, TEXT_SLICE_BYTES)("text")
    )
    # Materialize so the generated row ids stay stable across task retries.
    partial = materialize(
        partial.drop("text").withColumn("row", monotonically_increasing_id()), "sums"
    )
    rare = partial.select("row", explode("rare").alias("word"))
    rare = rare.join(words.filter(~is_frequent), "word")
    rare_sums = rare.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in _WORD_SCORES)
    )
    totals = [(col(n) + coalesce(f"rare_{n}", lit(0.0))).alias(n) for n in _WORD_SCORES]
    return (
        partial.drop("rare")
        .join(rare_sums, "row", "left")
        .select("doc_id", "n_words", *totals)
    )
