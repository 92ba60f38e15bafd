"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage takes the previous stage's output and the directory containing the `labels` and
`benchmark` tables. All stages but the last preserve their input columns, including extra ones, and
return an empty result for empty input. Null text is treated as empty; see each operator for how it
handles null and duplicate ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from shelfwright.llm import bpe, contamination, quality, secret_scan, simhash
from shelfwright.llm.frames import read_table, tokenizer_file
from shelfwright.llm.queries import BPE_FILE
from shelfwright.operators.sizing import repartition_for_parallelism
from shelfwright.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with much higher surprisal than those labelled high quality."""
    trusted_labels = read_table(spark, sf_dir, "labels").filter("quality = 1")
    classified = quality.classify_quality(
        _wrap_documents(docs, "doc_id", "text", "lang"), trusted_labels
    )
    return classified.filter("keep").select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of near-duplicate documents, choosing the lowest id."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    flagged = contamination.find_contamination(_wrap_documents(docs, "text"), benchmark)
    return flagged.filter("NOT contaminated").select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars` for redacted documents."""
    model = secret_scan.SecretModel.fit(secret_scan.build_training_samples(docs))
    scanned = secret_scan.find_secrets(_wrap_documents(docs, "text"), model)
    redacted = scanned.withColumn(
        "text", secret_scan.redact(col("text"), col("secrets"))
    )
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length_if_unchanged = when(size("secrets") == 0, col("document.n_chars"))
        length = length_if_unchanged.otherwise(F.length("text"))
        document = document.withField("n_chars", length)
    return redacted.select(document.alias("document")).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's `n_tokens` and token `ids`, overwriting those columns if present."""
    return bpe.encode(docs, bpe.load_encoder(tokenizer_file(BPE_FILE)))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        docs = materialize(
            apply_stage(spark, repartition_for_parallelism(docs, "doc_id"), sf_dir),
            name,
        )
    return docs


def _wrap_documents(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select `input_cols` plus the full row as a `document` struct that operators won't overwrite."""
    return docs.select(*input_cols, struct("*").alias("document"))
