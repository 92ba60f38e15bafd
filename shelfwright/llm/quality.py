"""A quality filter that rejects documents with high perplexity under a model of trusted text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    struct,
    xxhash64,
)

from shelfwright.llm.frames import (
    bounded_sample,
    in_fold,
    row_key,
    unique_column_name,
    with_struct_fields,
)
from shelfwright.llm.kneser_ney import KneserNey
from shelfwright.operators.joins import lookup
from shelfwright.scratch import materialize

# Bin width of the log-perplexity histogram, which bounds the error of the quantiles.
QUANTILE_STEP = 0.01
# Total nats by which a document may exceed its threshold, so one rare word cannot fail a short one.
ALLOWANCE = 15.0


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    max_training_documents: int = 2000,
    quantile: float = 0.95,
    multiplier: float = 3.0,
    min_calibration_documents: int = 20,
) -> DataFrame:
    """Add `perplexity`, its threshold `max_perplexity`, and `keep` to (`doc_id`, `text`, `lang`).

    A Kneser-Ney model is trained on up to about three quarters of the documents whose `doc_id` is
    in `trusted_ids`, capped at `max_training_documents`. The remaining trusted documents calibrate
    each language's threshold as `multiplier` times their perplexity `quantile`. The rejection rate
    therefore depends on the amount of low-quality text. A document at the threshold is kept.

    Rare words incur a spelling cost. To stop a single key or address from failing good prose, each
    document's threshold also allows for its highest spelling cost, capped at the total cost allowed
    for its other words.

    A null language, or one with fewer than `min_calibration_documents`, uses the global threshold.
    With no calibration documents the threshold is null and rejects nothing. A null or blank text is
    scored as a single end token and is never kept. A null id is never trusted, and duplicate rows
    count once.
    """
    trusted = trusted_ids.select("doc_id").dropna().distinct()
    train_ids = bounded_sample(trusted.filter(~in_fold(0, 4)), max_training_documents)
    train_ids = broadcast(materialize(train_ids, "training-ids"))
    train_df = docs.join(train_ids, "doc_id", "semi").select("text").distinct()
    model = KneserNey.fit(materialize(train_df, "trusted-text"))

    join_key = xxhash64(row_key(), "lang")
    keyed = docs.select(join_key.alias("key"), "doc_id", "lang", "text")
    scores = (
        keyed.groupBy("key", "doc_id", "lang")
        .count()
        .join(model.perplexities(keyed), "key")
    )
    scores = materialize(
        scores.withColumn("n_tokens", col("n_tokens") / col("count")), "scores"
    )
    calibration = scores.join(trusted, "doc_id", "semi").join(
        train_ids, "doc_id", "anti"
    )
    quantiles = materialize(language_quantiles(calibration, quantile), "quantiles")
    global_quantile = quantiles.filter("lang IS NULL").agg(F.max("quantile")).first()[0]
    by_lang = quantiles.filter(col("n_documents") >= min_calibration_documents).drop(
        "n_documents"
    )

    base_threshold = multiplier * coalesce("quantile", lit(global_quantile))
    n_other_words = greatest(col("n_tokens") - 2, lit(0))
    allowance = ALLOWANCE + least("oddest_word", n_other_words * log(base_threshold))
    threshold = base_threshold * exp(allowance / col("n_tokens"))
    keep = (col("n_tokens") > 1) & coalesce(col("perplexity") <= threshold, lit(True))
    result = struct("perplexity", threshold.alias("max_perplexity"), keep.alias("keep"))
    key_col = unique_column_name(docs, "key")
    result_col = unique_column_name(docs, "verdict")
    results = (
        lookup(scores, by_lang, "lang").select("key", result).toDF(key_col, result_col)
    )
    classified = docs.withColumn(key_col, join_key).join(results, key_col, "left")
    return with_struct_fields(classified, col(result_col)).drop(key_col, result_col)


def language_quantiles(scores: DataFrame, quantile: float) -> DataFrame:
    """Return (`lang`, `n_documents`, `quantile`) for `perplexity`. A null `lang` covers all rows.

    Rows are aggregated into a few thousand bins per language to avoid skew from a dominant one.
    """
    bin_index = ceil(log("perplexity") / QUANTILE_STEP).alias("step")
    rollup_lang = explode(array_distinct(array("lang", lit(None)))).alias("lang")
    bins = scores.select(rollup_lang, bin_index).groupBy("lang", "step").count()
    lang_window = Window.partitionBy("lang")
    upper_bins = bins.select(
        "lang",
        "step",
        F.sum("count").over(lang_window).alias("n_documents"),
        F.sum("count").over(lang_window.orderBy("step")).alias("so_far"),
    ).filter(col("so_far") >= quantile * col("n_documents"))
    quantile_value = exp(F.min("step") * QUANTILE_STEP)
    return upper_bins.groupBy("lang", "n_documents").agg(
        quantile_value.alias("quantile")
    )
