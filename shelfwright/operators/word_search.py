"""Exact top-k text search by sparse dot product, with MaxScore pruning to avoid scoring every text.

A few seed candidates are scored first, and the k-th best score becomes the query's threshold. A
text then only needs to be retrieved through the rarest word it shares with the query, and only if
that word's contribution plus the upper bound for all more frequent words reaches the threshold
(Turtle and Flood, 1995). Frequent words therefore generate few or no candidates.
"""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    desc,
    inline,
    least,
    map_from_entries,
    sqrt,
    struct,
    zeroifnull,
)

from shelfwright.functions.compare import SCORE_DECIMALS, round_score
from shelfwright.functions.vectors import sparse_dot
from shelfwright.operators.joins import lookup, lookup_columns, tiled_join
from shelfwright.operators.ordering import rank_top_k
from shelfwright.operators.sizing import fits_broadcast
from shelfwright.scratch import materialize

# Scores this far below the threshold may still tie with it after rounding.
_MARGIN = 2 * 10.0**-SCORE_DECIMALS


class WordSearch:
    """Top-`k` similarity search over `texts` for each query in `queries`.

    Texts are rows of (`id`, `word`, `weight`, `cost`). Queries are rows of (`query`, `word`,
    `wanted`, `budget`), where `wanted` is the word's weight. Both must have positive, L2-normalized
    weights. A text is eligible only if its cost is below the query's budget.
    """

    def __init__(self, texts: DataFrame, queries: DataFrame, k: int):
        self._offered = materialize(texts, "offered-words")
        self._k = k
        queries = materialize(queries, "wanted-words")
        query_words = materialize(queries.select("word").distinct(), "words")
        self._postings = lookup(self._offered, query_words, "word", "semi")
        self._wanted = materialize(
            lookup(queries, self._word_summaries(), "word", "inner"), "terms"
        )

    def best(self) -> DataFrame:
        """Return the top `k` texts per query, breaking ties by lowest id.

        The columns are (`query`, `budget`, `id`, `cost`, `similarity`, `position`).
        """
        unscored = self.contenders().join(self._first_guess, ["query", "id"], "anti")
        return self._top(
            self._first_guess.drop("position").union(self._score(unscored))
        )

    def contenders(self) -> DataFrame:
        """Return the candidate (`query`, `id`) pairs that could reach the score threshold.

        A query with fewer than `k` seed results has no threshold and needs no further candidates.
        """
        thresholds = self._first_guess.filter(col("position") == self._k).select(
            "query", "similarity"
        )
        more_frequent_words = Window.partitionBy("query").orderBy(
            desc("n_texts"), "word"
        )
        more_frequent_words = more_frequent_words.rowsBetween(
            Window.unboundedPreceding, -1
        )
        max_weight_bound = F.sum(col("wanted") * col("max_weight")).over(
            more_frequent_words
        )
        norm_bound = sqrt(F.sum(F.pow("wanted", 2)).over(more_frequent_words))
        terms = self._wanted.join(thresholds, "query").select(
            *("query", "word", "wanted", "budget", "max_weight"),
            (col("similarity") - zeroifnull(least(max_weight_bound, norm_bound))).alias(
                "gap"
            ),
        )
        cutoffs = terms.withColumn("min_weight", (col("gap") - _MARGIN) / col("wanted"))
        cutoffs = cutoffs.filter("min_weight <= max_weight").drop(
            "wanted", "max_weight", "gap"
        )
        cutoffs = materialize(cutoffs, "needed-words")
        if fits_broadcast(cutoffs):
            pairs = self._postings.join(cutoffs, "word")
        else:
            min_cutoffs = materialize(
                cutoffs.groupBy("word").agg(F.min("min_weight").alias("floor")),
                "floors",
            )
            pruned_postings = lookup(
                self._offered, min_cutoffs, "word", "inner"
            ).filter("weight >= floor")
            pairs = tiled_join(
                materialize(pruned_postings, "postings"),
                cutoffs,
                "word",
                ("id", "query"),
            )
        eligible = pairs.filter("weight >= min_weight AND cost < budget")
        return eligible.select("query", "id").distinct()

    @cached_property
    def _first_guess(self) -> DataFrame:
        seeds = self._wanted.select("query", "budget", inline("promising")).filter(
            "cost < budget"
        )
        return materialize(
            self._top(self._score(seeds.select("query", "id").distinct())),
            "first-guess",
        )

    def _word_summaries(self) -> DataFrame:
        """Return each word's `n_texts`, `max_weight` and seed candidates.

        The seeds are the `k` highest-weight and `k` lowest-cost texts. The latter guarantee that a
        query with fewer than `k` seeds within its budget has already found every eligible match.
        """
        highest_weight, lowest_cost = (
            rank_top_k(
                self._postings, [*order, desc("weight"), "id"], self._k, group=["word"]
            )
            for order in ([], ["cost"])
        )
        seeds = highest_weight.union(lowest_cost).groupBy("word")
        seeds = seeds.agg(collect_set(struct("id", "cost")).alias("promising"))
        stats = self._postings.groupBy("word").agg(count("*"), F.max("weight"))
        return materialize(
            stats.toDF("word", "n_texts", "max_weight").join(seeds, "word"), "words"
        )

    @cached_property
    def _vectors(self) -> dict[str, DataFrame]:
        def build_sparse_vectors(
            df: DataFrame, weight_col: str, *keys: str
        ) -> DataFrame:
            vector = map_from_entries(collect_list(struct("word", weight_col)))
            return materialize(
                df.groupBy(*keys).agg(vector.alias(weight_col)), "word-vectors"
            )

        return {
            "id": build_sparse_vectors(self._offered, "weight", "id", "cost"),
            "query": build_sparse_vectors(self._wanted, "wanted", "query", "budget"),
        }

    def _score(self, pairs: DataFrame) -> DataFrame:
        similarity = sparse_dot("weight", "wanted").alias("similarity")
        return lookup_columns(pairs, self._vectors).select(
            "query", "budget", "id", "cost", similarity
        )

    def _top(self, scored: DataFrame) -> DataFrame:
        return rank_top_k(
            scored, [round_score("similarity").desc(), "id"], self._k, group=["query"]
        )
