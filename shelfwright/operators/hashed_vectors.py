"""TF-IDF vectorization of descriptions using a fixed number of hash buckets.

The fitted state is one value per bucket, regardless of data size. After fitting, every step is a
projection and also works on streaming DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import ElementwiseProduct, HashingTF, Normalizer
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    col,
    explode,
    inline,
    lit,
    unwrap_udt,
)
from pyspark.sql.types import DoubleType, IntegerType, LongType

from shelfwright.functions.text import tokenize
from shelfwright.functions.vectors import array_sum
from shelfwright.operators.projection import filter_equals, create_literal_df
from shelfwright.schemas import DESCRIPTION_COL, PRODUCT_COL, REVIEW_COL, record

DEFAULT_BUCKETS = 20
# The weights are sent to every task and take 32 MB at this limit.
MAX_BUCKETS = 2**22

IDF_SCHEMA = record(
    bucket=IntegerType(),
    n_documents=LongType(),
    document_frequency=LongType(),
    idf=DoubleType(),
)


def sparse_indices(vector_col: str) -> Column:
    """Return the active bucket indices of a sparse vector."""
    return unwrap_udt(col(vector_col))["indices"]


def sparse_values(vector_col: str) -> Column:
    """Return the stored values of a sparse vector in bucket order."""
    return unwrap_udt(col(vector_col))["values"]


def explode_vectors(**vectors: str) -> Column:
    """Explode sparse vectors of the same text into one row per `bucket`, one column per vector."""
    buckets = sparse_indices(next(iter(vectors.values()))).alias("bucket")
    values = (
        sparse_values(vector_col).alias(name) for name, vector_col in vectors.items()
    )
    return inline(arrays_zip(buckets, *values))


def hashing_tf(
    df: DataFrame, tokens: Column, n_buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Add `counts`, a sparse vector with the number of `tokens` in each hash bucket.

    Uses standard MurmurHash3. Spark SQL's `hash` handles trailing bytes differently.
    """
    if not 0 < n_buckets <= MAX_BUCKETS:
        raise ValueError(f"the number of buckets must be from 1 to {MAX_BUCKETS}")
    hasher = HashingTF(numFeatures=n_buckets, inputCol="_tokens", outputCol="counts")
    return hasher.transform(df.withColumn("_tokens", tokens)).drop("_tokens")


def term_counts(df: DataFrame, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add `counts` for the tokens of each row's description."""
    return hashing_tf(df, tokenize(DESCRIPTION_COL), n_buckets)


def l2_normalize(df: DataFrame, input_col: str, output_col: str = "unit") -> DataFrame:
    """Add `input_col` scaled to unit L2 norm as `output_col`. Zero vectors are unchanged."""
    return Normalizer(p=2.0, inputCol=input_col, outputCol=output_col).transform(df)


def _multiply_elementwise(
    df: DataFrame, input_col: str, factors: np.ndarray, output_col: str
) -> DataFrame:
    scaler = ElementwiseProduct(
        scalingVec=DenseVector(factors), inputCol=input_col, outputCol=output_col
    )
    return scaler.transform(df)


def _collect_sorted_by_bucket(table: DataFrame) -> pa.Table:
    collected = table.limit(MAX_BUCKETS + 1).toArrow()
    if not 0 < collected.num_rows <= MAX_BUCKETS:
        raise ValueError(f"stored weights must have from 1 to {MAX_BUCKETS} buckets")
    return collected.sort_by("bucket")


@dataclass(frozen=True, eq=False)
class BucketIdf:
    """IDF model holding the total document count and each bucket's document frequency."""

    n_documents: int
    frequencies: np.ndarray

    @classmethod
    def fit(cls, tf_df: DataFrame, n_buckets: int = DEFAULT_BUCKETS) -> BucketIdf:
        """Fit on the `counts` column, using an extra sentinel bucket to count the documents."""
        exploded = tf_df.select(
            explode(array_append(sparse_indices("counts"), n_buckets))
        )
        buckets, counts = exploded.groupBy("col").count().toArrow().columns
        totals = np.zeros(n_buckets + 1, dtype=np.int64)
        totals[buckets.to_numpy()] = counts.to_numpy()
        return cls(int(totals[-1]), totals[:-1])

    @classmethod
    def from_table(cls, table: DataFrame) -> BucketIdf:
        """Load the model from a table produced by `as_table`."""
        collected = _collect_sorted_by_bucket(table)
        return cls(
            collected["n_documents"][0].as_py(),
            collected["document_frequency"].to_numpy(),
        )

    @property
    def n_buckets(self) -> int:
        return len(self.frequencies)

    @property
    def weights(self) -> np.ndarray:
        """The smoothed inverse document frequency of each bucket."""
        return np.log((self.n_documents + 1) / (self.frequencies + 1))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as one row per bucket, including empty buckets."""
        buckets = enumerate(zip(self.frequencies.tolist(), self.weights.tolist()))
        rows = ((bucket, self.n_documents, *stats) for bucket, stats in buckets)
        return create_literal_df(spark, rows, IDF_SCHEMA)

    def weigh(self, tf_df: DataFrame) -> DataFrame:
        """Apply IDF weights to `counts`, adding `tfidf` and its L2-normalized vector `unit`."""
        return l2_normalize(
            _multiply_elementwise(tf_df, "counts", self.weights, "tfidf"), "tfidf"
        )


@dataclass(frozen=True, eq=False)
class AnchorScorer:
    """Scores cosine similarity to an anchor product's description, from its lowest-id review."""

    idf: BucketIdf
    anchor: np.ndarray | None

    @classmethod
    def fit(
        cls, documents: DataFrame, anchor_id: int, n_buckets: int = DEFAULT_BUCKETS
    ) -> AnchorScorer:
        idf = BucketIdf.fit(term_counts(documents, n_buckets), n_buckets)
        anchor_df = (
            filter_equals(documents, **{PRODUCT_COL: anchor_id})
            .orderBy(REVIEW_COL)
            .limit(1)
        )
        anchor_rows = (
            idf.weigh(term_counts(anchor_df, n_buckets)).select("unit").collect()
        )
        return cls(idf, anchor_rows[0]["unit"].toArray() if anchor_rows else None)

    @classmethod
    def from_table(cls, table: DataFrame) -> AnchorScorer:
        """Load the scorer from a table produced by `as_table`."""
        anchor = _collect_sorted_by_bucket(table)["anchor"]
        return cls(
            BucketIdf.from_table(table),
            None if anchor.null_count else anchor.to_numpy(),
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the IDF table with each bucket's value from the `anchor` vector."""
        entries = [] if self.anchor is None else enumerate(self.anchor.tolist())
        anchor_df = create_literal_df(
            spark, entries, record(IDF_SCHEMA["bucket"], anchor=DoubleType())
        )
        return self.idf.as_table(spark).join(anchor_df, "bucket", "left")

    def score(self, df: DataFrame) -> DataFrame:
        """Add each description's `similarity` to the anchor, or return no rows if there is none."""
        if self.anchor is None:
            return df.withColumn("similarity", lit(0.0)).filter(lit(False))
        vectors = self.idf.weigh(term_counts(df, self.idf.n_buckets))
        multiplied = _multiply_elementwise(vectors, "unit", self.anchor, "_shared")
        return multiplied.select(
            *df.columns, array_sum(sparse_values("_shared")).alias("similarity")
        )
