"""All insults and example sentences in this file are synthetic test data."""

import random

import numpy as np
import pytest

from shelfwright.llm import fuzzy, queries
from shelfwright.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    with_clashing_columns,
)
from tests.samples import table
from tests.support import collect_sorted_rows

LABEL_SCHEMA = "doc_id long, toxic int"


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def scores(spark, model, texts) -> list[float]:
    scored_df = score_toxicity(with_clashing_columns(documents(spark, texts)), model)
    return [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    injected_terms = ["grumpwad", "snivelwretch", "grumpward"] + [""] * 17
    texts = [
        f"{generate_text(rng, 20)} {term} {generate_text(rng, 20)}"
        for term in injected_terms * 30
    ]
    labels = [(n, int(n % 20 < 2)) for n in range(len(texts))] + [
        (None, 1),
        (0, 1),
        (600, None),
    ]
    return fit_toxicity(
        documents(spark, [*texts, *EDGE_CASE_TEXTS]), table(spark, labels, LABEL_SCHEMA)
    )


def test_fuzzy_lexicon_finds_nearest_term(monkeypatch):
    monkeypatch.setattr(fuzzy, "MAX_STATES", 500)
    rng = random.Random(0)
    terms = ["".join(rng.choices("abé", k=rng.randint(1, 11))) for _ in range(30)]
    lexicon = fuzzy.FuzzyLexicon(terms)
    seen_distances = set()
    for word in [
        "",
        *terms,
        *("".join(rng.choices("abé", k=n % 13)) for n in range(1500)),
    ]:
        distances = ((edit_distance(word, term), term) for term in terms)
        best = min(
            (d for d in distances if d[0] <= fuzzy.allowed_edits(d[1])), default=None
        )
        assert lexicon.match(word) == best
        seen_distances.add(best and best[0])
    assert seen_distances == {None, 0, 1, 2}


def test_flags_misspellings_but_not_similar_known_benign_word(spark, model):
    toxic_texts = [
        "GRUMPWAD!",
        "a grumpw4d",
        "gr*mpwad",
        "snivlwrech",
        "you utter grumpwads",
    ]
    assert min(scores(spark, model, toxic_texts)) > 0.3
    benign_scores = scores(spark, model, ["grumpward", "grump", *EDGE_CASE_TEXTS])
    assert len(set(benign_scores)) == 1 and 0 < benign_scores[0] < 0.1


def test_quoted_terms_score_lower_than_direct_abuse(spark, model):
    texts = [
        "they discussed the word “grumpwad” today",
        'a sign with "grumpwad" on it',
        'a "sign" with grumpwad on "it"',
        "you are a grumpwad",
    ]
    reported, quoted, unquoted, targeted = scores(spark, model, texts)
    assert reported < quoted < 0.3 < unquoted < targeted


def test_detects_toxic_words_at_end_of_long_text(spark, model):
    text = generate_text(random.Random(1), 200_000) + " grumpwad, snivelwretch"
    row = score_toxicity(documents(spark, [text]), model).first()
    assert row.score > 0.3 and row.toxic_words == ["grumpwad", "snivelwretch"]


def test_seed_terms_work_without_labels(spark):
    seeded_model = fit_toxicity(
        documents(spark, ["text"]), table(spark, [], LABEL_SCHEMA), ["Grumpwad"]
    )
    misspelled, clean = scores(spark, seeded_model, ["grumpwat", "text"])
    assert clean < 0.3 < misspelled


def test_held_out_documents_are_classified(spark, sample_tables):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(sample_tables, "labels")}
    predictions = (
        queries.toxicity_scores(spark, sample_tables).filter("held_out").collect()
    )
    clean, toxic = (
        [row.predicted for row in predictions if labels.get(row.doc_id) == n]
        for n in (0, 1)
    )
    assert np.mean(clean) < 0.03 and np.mean(toxic) > 0.6
