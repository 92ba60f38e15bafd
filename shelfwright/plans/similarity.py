"""Description similarity search: similar products, phrase search and cheaper alternatives."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
)

from shelfwright.functions.compare import fingerprint, round_score
from shelfwright.functions.text import tokenize
from shelfwright.operators.dedup import deduplicate_products
from shelfwright.operators.hashed_vectors import (
    DEFAULT_BUCKETS,
    AnchorScorer,
    BucketIdf,
    sparse_indices,
    hashing_tf,
    term_counts,
)
from shelfwright.operators.joins import lookup
from shelfwright.operators.neighbours import approximate_neighbours, exact_neighbours
from shelfwright.operators.ordering import number_rows, rank_top_k
from shelfwright.operators.sizing import repartition_for_parallelism
from shelfwright.operators.word_index import WordIndex, normalize_weights
from shelfwright.operators.word_search import WordSearch
from shelfwright.schemas import DESCRIPTION_COL, PRODUCT_COL, REVIEW_COL
from shelfwright.scratch import materialize

DEFAULT_ANCHOR = 1
PAGE_SIZE = 20
WIDE_BUCKETS = 2**18


def similarity_order(*tie_breakers: str) -> list[Column | str]:
    """Return the sort keys for rankings: rounded `similarity` descending, then `tie_breakers`."""
    return [round_score("similarity").desc(), *tie_breakers]


def _prepare_documents(listings: DataFrame) -> DataFrame:
    return repartition_for_parallelism(
        listings.select(PRODUCT_COL, REVIEW_COL, DESCRIPTION_COL), REVIEW_COL
    )


def cosine_to_anchor(
    listings: DataFrame,
    anchor_id: int = DEFAULT_ANCHOR,
    n_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Compute each document's cosine `similarity` to the anchor product.

    Returns no rows if the anchor product does not exist.
    """
    documents = _prepare_documents(listings)
    return (
        AnchorScorer.fit(documents, anchor_id, n_buckets)
        .score(documents)
        .drop(DESCRIPTION_COL)
    )


def similar_documents(
    listings: DataFrame,
    anchor_id: int = DEFAULT_ANCHOR,
    k: int = PAGE_SIZE,
    n_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Return the `k` documents most similar to the anchor, including the anchor's own."""
    scored = cosine_to_anchor(listings, anchor_id, n_buckets)
    ranked = rank_top_k(scored, similarity_order(PRODUCT_COL, REVIEW_COL), k)
    return ranked.select("position", *scored.columns)


def rank_documents(
    listings: DataFrame,
    anchor_id: int = DEFAULT_ANCHOR,
    n_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Rank all documents by similarity to the anchor, adding a 1-based `position`."""
    # Materialize because range partitioning reads its input twice, once to sample it.
    scored = materialize(
        cosine_to_anchor(listings, anchor_id, n_buckets), "similarities"
    )
    ranked = number_rows(
        scored, similarity_order(PRODUCT_COL, REVIEW_COL), "position", start=1
    )
    return ranked.select("position", *scored.columns)


def find_similar_distinct_products(
    listings: DataFrame,
    anchor_id: int = DEFAULT_ANCHOR,
    k: int = PAGE_SIZE,
    n_buckets: int = WIDE_BUCKETS,
) -> DataFrame:
    """Return the `k` distinct products most similar to the anchor, excluding the anchor itself."""
    products = materialize(
        deduplicate_products(listings, REVIEW_COL, DESCRIPTION_COL), "products"
    )
    candidates = cosine_to_anchor(products, anchor_id, n_buckets).filter(
        col(PRODUCT_COL) != anchor_id
    )
    ranked = rank_top_k(candidates, similarity_order(PRODUCT_COL), k)
    return ranked.select("position", PRODUCT_COL, "similarity")


def fit_document_idf(
    listings: DataFrame, n_buckets: int = DEFAULT_BUCKETS
) -> BucketIdf:
    """Fit IDF weights per hash bucket, treating each review as a document."""
    return BucketIdf.fit(
        term_counts(_prepare_documents(listings), n_buckets), n_buckets
    )


def build_document_vectors(
    listings: DataFrame, idf: BucketIdf | None = None
) -> DataFrame:
    """Build each document's sparse `counts`, `tfidf` and `unit` vectors; fit `idf` if omitted."""
    idf = idf or fit_document_idf(listings)
    return idf.weigh(term_counts(_prepare_documents(listings), idf.n_buckets)).drop(
        DESCRIPTION_COL
    )


def build_product_vectors(
    listings: DataFrame, n_buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Return each product's `id` and unit TF-IDF `vector` as an array, fitting IDF on products."""
    counts = term_counts(deduplicate_products(listings, DESCRIPTION_COL), n_buckets)
    counts = materialize(counts.drop(DESCRIPTION_COL), "term-counts")
    tfidf = BucketIdf.fit(counts, n_buckets).weigh(counts)
    return tfidf.select(
        col(PRODUCT_COL).alias("id"), vector_to_array("unit").alias("vector")
    )


def find_similar_products_batch(
    listings: DataFrame, requests: DataFrame, k: int = PAGE_SIZE
) -> DataFrame:
    """Return the `k` products most similar to each request's anchor, excluding the anchor itself.

    Requests with an unknown anchor return no rows.
    """
    vectors = build_product_vectors(listings)
    queries = requests.select("request_id", col(PRODUCT_COL).alias("query"))
    anchors = vectors.join(queries.selectExpr("query AS id").distinct(), "id")
    neighbours = exact_neighbours(anchors, vectors, k).withColumnRenamed(
        "probe", "query"
    )
    return _join_results_to_requests(
        queries, neighbours, "position", col("member").alias(PRODUCT_COL), "similarity"
    )


def find_product_neighbours(listings: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """Find the `k` approximate nearest neighbours of each product with a non-zero vector."""
    vectors = materialize(build_product_vectors(listings), "vectors").filter(
        array_max("vector") > 0
    )
    neighbours = approximate_neighbours(vectors, vectors, k)
    return neighbours.select("probe", "member", "similarity").toDF(
        PRODUCT_COL, "neighbour_id", "similarity"
    )


def search_phrases(
    listings: DataFrame, requests: DataFrame, k: int = PAGE_SIZE
) -> DataFrame:
    """Return the `k` products whose descriptions best match each request's phrase."""
    index = WordIndex.of_products(listings)
    queries = requests.select(
        "request_id", "phrase", fingerprint("phrase").alias("query")
    )
    phrase_weights = index.weigh_texts(
        queries.select("query", "phrase").distinct(), "phrase"
    )
    query_terms = normalize_weights(phrase_weights, "query").selectExpr(
        "query", "word", "weight wanted", "1 budget"
    )
    postings = normalize_weights(index.weights(), PRODUCT_COL).select(
        PRODUCT_COL, "word", "weight", lit(0)
    )
    results = WordSearch(
        postings.toDF("id", "word", "weight", "cost"), query_terms, k
    ).best()
    return _join_results_to_requests(
        queries, results, "position", col("id").alias(PRODUCT_COL), "similarity"
    )


def cheaper_alternatives(
    listings: DataFrame, requests: DataFrame, k: int = PAGE_SIZE
) -> DataFrame:
    """For each request, return the `k` most similar products that cost less than its anchor."""
    weights = WordIndex.of_products(listings, "discounted_price").weights()
    normalized = normalize_weights(
        weights.filter(col("discounted_price") > 0), PRODUCT_COL
    )
    postings = normalized.selectExpr(
        f"{PRODUCT_COL} AS id", "word", "weight", "discounted_price AS cost"
    )
    queries = requests.select("request_id", col(PRODUCT_COL).alias("query"))
    query_terms = postings.toDF("query", "word", "wanted", "budget")
    results = WordSearch(
        postings, query_terms.join(queries.select("query").distinct(), "query"), k
    ).best()
    renames = {"id": PRODUCT_COL, "cost": "discounted_price", "budget": "anchor_price"}
    columns = "position", PRODUCT_COL, "similarity", "discounted_price", "anchor_price"
    return _join_results_to_requests(
        queries, results.withColumnsRenamed(renames), *columns
    )


def _join_results_to_requests(
    requests: DataFrame, results: DataFrame, *columns: Column | str
) -> DataFrame:
    """Join results computed once per distinct `query` back to every request with that query."""
    pages = results.groupBy("query").agg(collect_list(struct(*columns)).alias("page"))
    joined = lookup(requests, materialize(pages, "pages"), "query", "inner")
    return joined.select("request_id", inline("page"))


def build_token_vocabulary(
    listings: DataFrame, n_buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Return each token with its counts, hash bucket, and the number of tokens in that bucket."""
    # Emit each document's full and distinct token lists, so neither count needs a distinct aggregate.
    token_lists = _prepare_documents(listings).select(
        explode(array(tokenize(DESCRIPTION_COL))).alias("all")
    )
    token_lists = token_lists.selectExpr(
        "stack(2, false, all, true, array_distinct(all)) AS (once, tokens)"
    )
    tokens = token_lists.select("once", explode("tokens").alias("token")).groupBy(
        "token"
    )
    tokens = tokens.agg(
        count_if(~col("once")).alias("n_occurrences"),
        count_if("once").alias("n_documents"),
    )
    hashed = hashing_tf(tokens, array("token"), n_buckets)
    hashed = materialize(
        hashed.withColumn("bucket", sparse_indices("counts")[0]).drop("counts"),
        "tokens",
    )
    # Safe to broadcast: one row per bucket, and the number of buckets is fixed.
    bucket_sizes = hashed.groupBy("bucket").agg(count("*").alias("n_bucket_tokens"))
    return hashed.join(broadcast(bucket_sizes), "bucket").select(
        "token", "bucket", "n_occurrences", "n_documents", "n_bucket_tokens"
    )
