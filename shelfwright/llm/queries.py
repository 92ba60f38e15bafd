"""Corpus operators exposed as (spark, data_dir) queries over a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic)
and `benchmark` (item_id, text). Large outputs are returned as SHA-256 digests, so that two runs
can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from shelfwright.llm import (
    bpe,
    contamination,
    language,
    lattice,
    likelihood,
    quality,
    repeats,
    secret_scan,
    simhash,
    toxicity,
)
from shelfwright.llm.frames import in_fold, read_documents, read_table, tokenizer_file

# Public vocabulary files, loaded from `TOKENIZER_DIR`.
BPE_FILE = "word_bpe_49k.json"
PIECES_FILE = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.3


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, and all its spans as `kind:start:end`.

    `base_sha256` is the digest of the pattern matches only, excluding Markov chain detections.
    """
    docs = read_documents(spark, data_dir)
    model = secret_scan.SecretModel.fit(secret_scan.build_training_samples(docs))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    counts = [
        size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
        for kind in secret_scan.KINDS
    ]
    return secret_scan.find_secrets(docs, model).select(
        "doc_id",
        *counts[:-1],
        sha2(format_spans(filter_spans(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        counts[-1],
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one of five folds `held_out` from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(0, 5))
    model = language.fit_language_model(docs.filter(~col("held_out")))
    predictions = language.identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's matched words and benchmark items, using word 13-gram overlap."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return contamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word spans covered by passages of 50+ words that occur in multiple documents.

    Deduplication keeps the spans marked `is_first` and removes the rest.
    """
    spans = repeats.find_repeated_spans(read_documents(spark, data_dir))
    n_words = (col("end_word") - col("start_word")).alias("n_words")
    return spans.select("doc_id", "start_word", "end_word", n_words, "is_first")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and `keep` flag, training on those with `quality = 1`."""
    trusted = read_table(spark, data_dir, "labels").filter("quality = 1")
    classified = quality.classify_quality(read_documents(spark, data_dir), trusted)
    return classified.select("doc_id", "lang", "perplexity", "max_perplexity", "keep")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with one of four folds `held_out` from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the digests of its token ids and decoded text."""
    encoder = bpe.load_encoder(tokenizer_file(BPE_FILE))
    return bpe.encode(
        read_documents(spark, data_dir), encoder, ["packed_ids", "decoded"]
    ).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 likelihood, with one of seven folds `held_out` from training."""
    model = lattice.read_unigram_model(tokenizer_file(PIECES_FILE))
    held_out = in_fold(2, 7)
    scores = likelihood.score_documents(
        read_documents(spark, data_dir), model, ~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of four.
    """
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
