"""TF-IDF without feature hashing. The vocabulary grows with the data, so it stays a DataFrame."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, log, sqrt

from shelfwright.functions.text import words
from shelfwright.operators.dedup import deduplicate_products
from shelfwright.operators.joins import lookup
from shelfwright.schemas import DESCRIPTION_COL, PRODUCT_COL
from shelfwright.scratch import materialize


@dataclass(frozen=True)
class WordIndex:
    """Inverted index of `postings` (`count` per product and `word`) and `vocabulary` (`idf` per word)."""

    postings: DataFrame
    vocabulary: DataFrame

    @classmethod
    def of_products(cls, listings: DataFrame, *extra_cols: str) -> WordIndex:
        """Index each product's description, keeping `extra_cols` in the postings."""
        products = deduplicate_products(listings, DESCRIPTION_COL, *extra_cols)
        postings = materialize(_count_words(products, DESCRIPTION_COL), "postings")
        n_products = listings.select(PRODUCT_COL).distinct().count()
        doc_frequencies = postings.groupBy("word").agg(count("*").alias("n_products"))
        idf = log((n_products + 1) / (col("n_products") + 1))
        return cls(
            postings, materialize(doc_frequencies.withColumn("idf", idf), "vocabulary")
        )

    def weights(self) -> DataFrame:
        """Return the postings with document frequency (`n_products`) and TF-IDF `weight`."""
        return self._weigh(self.postings)

    def weigh_texts(self, texts: DataFrame, text_col: str) -> DataFrame:
        """Compute TF-IDF weights for other texts, keyed by all columns except `text_col`.

        Out-of-vocabulary words are dropped.
        """
        return self._weigh(_count_words(texts, text_col))

    def _weigh(self, counts: DataFrame) -> DataFrame:
        with_idf = lookup(counts, self.vocabulary, "word", "inner")
        return with_idf.withColumn("weight", col("count") * col("idf")).drop(
            "count", "idf"
        )


def normalize_weights(weights: DataFrame, id_col: str) -> DataFrame:
    """L2-normalize each text's vector, keeping only positive weights."""
    weight = col("weight")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy(id_col)))
    return weights.filter(weight > 0).withColumn("weight", weight / norm)


def _count_words(texts: DataFrame, text_col: str) -> DataFrame:
    occurrences = texts.withColumn("word", explode(words(text_col))).drop(text_col)
    return occurrences.groupBy(*occurrences.columns).count()
