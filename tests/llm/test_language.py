import random
from collections import Counter

import numpy as np
import pytest

from shelfwright.llm import queries
from shelfwright.llm.language import NgramHasher, fit_language_model, identify_language
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    read_rows,
    with_clashing_columns,
)
from tests.samples import table
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "lang string, text string"


def predictions(spark, model, texts) -> list[tuple]:
    predicted = identify_language(with_clashing_columns(documents(spark, texts)), model)
    return [
        row[1:]
        for row in collect_sorted_rows(predicted, "doc_id", "lang_pred", "score")
    ]


def test_score_matches_naive_bayes_posterior(spark):
    def count_ngrams(text: str) -> Counter:
        padded = f" {text.lower()} "
        ngrams = (
            padded[n : n + size]
            for size in (1, 2)
            for n in range(len(padded) - size + 1)
        )
        return Counter(ngram for ngram in ngrams if ngram.strip())

    rows = [
        ("x", "Abba ab"),
        ("x", "ba"),
        ("y", "cab cc"),
        (None, "abc"),
        ("z", None),
        ("z", "1"),
    ]
    counts_by_lang = [
        count_ngrams("Abba ab") + count_ngrams("ba"),
        count_ngrams("cab cc"),
    ]
    vocabulary = counts_by_lang[0] | counts_by_lang[1]
    joint_probs = np.array([2 / 3, 1 / 3])
    for ngram in filter(vocabulary.get, count_ngrams("bac q").elements()):
        joint_probs *= [
            (counts[ngram] + 0.5) / (counts.total() + 0.5 * len(vocabulary))
            for counts in counts_by_lang
        ]
    model = fit_language_model(
        table(spark, rows, LABELLED_SCHEMA), NgramHasher(2), smoothing=0.5
    )
    assert model.languages == ["x", "y"]
    expected = "xy"[joint_probs.argmax()], pytest.approx(
        joint_probs.max() / joint_probs.sum()
    )
    assert predictions(spark, model, ["bac q"]) == [expected]


def test_handles_edge_cases_ties_and_long_texts(spark):
    rng = random.Random(0)
    rows = [(lang, generate_text(rng, 200, lang)) for lang in SYLLABLES]
    labelled = table(spark, [*rows, ("zz", rows[0][1])], LABELLED_SCHEMA)
    long_text = (
        generate_text(rng, 20_000, "oo") + " " + generate_text(rng, 100_000, "ii")
    )
    actual = predictions(
        spark, fit_language_model(labelled), [None, "", "1 😀", rows[0][1], long_text]
    )
    assert actual == [("und", 0.0)] * 3 + [("aa", pytest.approx(0.5)), ("ii", 1.0)]
    assert predictions(spark, fit_language_model(labelled.limit(0)), ["word"]) == [
        ("und", 0.0)
    ]


def test_fit_rejects_too_many_languages(spark):
    labelled = spark.range(300).selectExpr("string(id) AS lang", "'text' AS text")
    with pytest.raises(ValueError, match="more than 256 languages"):
        fit_language_model(labelled)


def test_accuracy_on_held_out_documents(spark, sample_tables):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_rows(sample_tables)}
    actual = queries.language_predictions(spark, sample_tables).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in actual if row.held_out]
    assert len(actual) == len(labels) and np.mean(is_correct) > 0.98
