"""A weighted-vote text classifier stored as a table of each `word`'s top `label` and `vote` weight.

Fitting is an aggregation and prediction is a join, so neither the vocabulary size nor the number
of labels is limited by the memory of a single process.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    log,
    min_by,
    struct,
)
from pyspark.sql.types import DoubleType, StringType

from shelfwright.functions.compare import round_score
from shelfwright.functions.text import words
from shelfwright.operators.joins import lookup, lookup_columns
from shelfwright.schemas import record
from shelfwright.scratch import materialize

VOTE_SCHEMA = record(word=StringType(), label=StringType(), vote=DoubleType())

# Sentinel token added to every text. It provides the text count per label and a zero-weight
# fallback vote for the most frequent label.
_PRIOR_TOKEN = ""


def fit_votes(examples: DataFrame, text_col: str, label_col: str) -> DataFrame:
    """Return each word's top label and vote weight, `p * ln(p / prior)`, where `p` is P(label | word).

    Each word's counts are smoothed with one pseudo-document distributed according to the prior,
    which reduces the influence of rare words.
    """
    tokens = examples.select(
        col(label_col).alias("label"), _explode_distinct_words(text_col)
    )
    counts = materialize(
        tokens.groupBy("word", "label").agg(count("*").alias("n")), "word-counts"
    )
    label_totals = counts.filter(col("word") == _PRIOR_TOKEN).selectExpr(
        "label", "n AS n_label"
    )
    word_totals = counts.groupBy("word").agg(F.sum("n").alias("n_word"))

    prior = col("n_label") / lit(label_totals.agg(F.sum("n_label")).first()[0])
    posterior = (col("n") + prior) / (col("n_word") + 1)
    candidates = lookup_columns(counts, {"label": label_totals, "word": word_totals})
    candidates = candidates.withColumn(
        "vote", round_score(posterior * log(posterior / prior))
    )
    best = min_by(struct("label", "vote"), struct(-col("vote"), -col("n"), "label"))
    return candidates.groupBy("word").agg(best.alias("best")).select("word", "best.*")


def predict_labels(
    df: DataFrame, key_col: str, text_col: str, votes: DataFrame
) -> DataFrame:
    """Return the `label` with the highest vote total per key, or null if there are no votes."""
    word_votes = lookup(
        df.select(key_col, _explode_distinct_words(text_col)), votes, "word"
    )
    totals = word_votes.groupBy(key_col, "label").agg(
        round_score(F.sum("vote")).alias("total")
    )
    sort_key = struct(isnull("label"), -col("total"), "label")
    return totals.groupBy(key_col).agg(min_by("label", sort_key).alias("label"))


def _explode_distinct_words(text_col: str) -> Column:
    tokens = array_union(coalesce(words(text_col), array()), array(lit(_PRIOR_TOKEN)))
    return explode(tokens).alias("word")
