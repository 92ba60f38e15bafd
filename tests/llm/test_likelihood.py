import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfwright.llm import queries
from shelfwright.llm.frames import read_table, tokenizer_file
from shelfwright.llm.lattice import build_unigram_model, read_unigram_model
from shelfwright.llm.likelihood import score_documents
from shelfwright.llm.texts import Texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    generate_text,
    read_rows,
    with_clashing_columns,
    words_of,
)
from tests.samples import table
from tests.support import nulls_first, collect_sorted_rows

SPELLINGS = ["a", "b", "ab", "ba", "aba", " b", "é", "aé", "abab"]
PIECES = build_unigram_model(
    {piece.encode(): -n / 3 for n, piece in enumerate(SPELLINGS)}
)


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    prefixes = [
        (n, len(piece))
        for n, piece in enumerate(PIECES.spellings)
        if word.startswith(piece)
    ]
    return [
        [n, *rest]
        for n, size in prefixes
        for rest in enumerate_segmentations(word[size:])
    ] or [[]]


def reference_tokenize(text: str | None) -> list:
    return [*words_of(ascii_lower(text)), None]


def expected_base_columns(text: str | None, counts: Counter, total: int) -> tuple:
    tokens = reference_tokenize(text)
    score = sum(
        math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
    )
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        total,
        pytest.approx(score),
    )


def test_forward_backward_sums_over_all_segmentations():
    words = [word.encode() for word in ("ababab", "", " baéz", "a", "bbaba")]
    word_batch = Texts.of(pa.array(words))
    frequencies = np.arange(1, 6)
    likelihoods = []
    expected_counts = np.zeros(len(PIECES.spellings))
    for word, frequency in zip(words, frequencies):
        paths = enumerate_segmentations(word)
        probabilities = [math.exp(PIECES.scores[path].sum()) for path in paths]
        likelihoods.append(sum(probabilities))
        for path, probability in zip(paths, probabilities):
            np.add.at(expected_counts, path, frequency * probability / likelihoods[-1])
    np.testing.assert_allclose(PIECES.log_likelihoods(word_batch), np.log(likelihoods))
    np.testing.assert_allclose(
        PIECES.expected_counts(word_batch, frequencies), expected_counts
    )


def test_long_word_does_not_underflow():
    (actual,) = PIECES.log_likelihoods(Texts.of(pa.array(["z" * 70_000])))
    assert actual == pytest.approx(70_000 * PIECES.scores[ord("z")])


def test_broadcast_and_joined_word_scores_match_reference_on_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr("shelfwright.llm.likelihood.MAX_FREQUENT_WORDS", 200)
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng, n) for n in (5, 50, 500, 50_000))]
    rows = [*enumerate(texts), (2, "ab ab"), (2, "ab ab"), (None, "AB unseen")]
    docs = with_clashing_columns(
        table(spark, rows, "doc_id long, text string").coalesce(2)
    )
    train_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 2 == 0
    ]
    counts = Counter(
        token for text in train_texts for token in reference_tokenize(text)
    )
    eos_prob = (len(train_texts) + 1) / (counts.total() + 2)
    model = type(PIECES)(PIECES.spellings, PIECES.scores + math.log1p(-eos_prob))

    def compute_score(text: str | None) -> float:
        words = Texts.of(
            pa.array([f" {word}" for word in reference_tokenize(text)[:-1]])
        )
        return (model.log_likelihoods(words).sum() + math.log(eos_prob)) / math.log(10)

    expected = [
        (
            doc_id,
            *expected_base_columns(text, counts, counts.total()),
            pytest.approx(compute_score(text)),
        )
        for doc_id, text in rows
    ]
    actual = score_documents(docs, PIECES, col("doc_id") % 2 == 0, n_passes=0)
    assert collect_sorted_rows(actual) == sorted(
        expected, key=lambda row: nulls_first(row[:2])
    )


def test_query_counts_are_exact_and_training_improves_held_out_likelihood(
    spark, sample_tables
):
    docs = sorted((doc["doc_id"], doc["text"]) for doc in read_rows(sample_tables))
    held_out_ids = {
        doc_id for doc_id, _ in docs if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id, text in docs
        if doc_id not in held_out_ids
        for token in reference_tokenize(text)
    )
    total = counts.total()
    actual = collect_sorted_rows(queries.document_likelihoods(spark, sample_tables))
    expected = [
        (doc_id, doc_id in held_out_ids, *expected_base_columns(text, counts, total))
        for doc_id, text in docs
    ]
    assert [row[:-1] for row in actual] == expected

    held_out_docs = read_table(spark, sample_tables, "documents").filter(
        col("doc_id").isin(held_out_ids)
    )
    initial_model = read_unigram_model(tokenizer_file(queries.PIECES_FILE))
    baseline = score_documents(held_out_docs, initial_model, lit(False))
    baseline_score = baseline.agg(F.sum("score")).first()[0]
    trained_score = sum(r[-1] for r in actual if r[1])
    assert 0.8 * baseline_score < trained_score < 0
