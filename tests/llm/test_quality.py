"""Tests for quality filtering. All low-quality text in this file is synthetic."""

import math
import random
import string
import sys
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shelfwright.llm import kneser_ney, queries
from shelfwright.llm.kneser_ney import END, UNKNOWN, KneserNey
from shelfwright.llm.quality import classify_quality, language_quantiles
from shelfwright.llm.texts import Texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    with_clashing_columns,
    words_of,
)
from tests.samples import table
from tests.support import collect_sorted_rows


class ReferenceKneserNey:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, sentences: list[tuple], order: int, n_outcomes: int):
        self.n_outcomes = n_outcomes
        counts = Counter(
            s[max(n - order, 0) : n] for s in sentences for n in range(2, len(s) + 1)
        )
        self.discounts = {}
        self.followers = defaultdict(Counter)
        for size in range(order, 0, -1):
            order_counts = {
                ngram: n for ngram, n in counts.items() if len(ngram) == size
            }
            counts.update(ngram[1:] for ngram in order_counts)
            for ngram, n in order_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = n
            t, self.discounts[size] = Counter(order_counts.values()), [0, 0.5, 1, 1.5]
            if all(t[n] for n in (1, 2, 3, 4)):
                y = t[1] / (t[1] + 2 * t[2])
                estimates = [n - (n + 1) * y * t[n + 1] / t[n] for n in (1, 2, 3)]
                if min(estimates) > 0:
                    self.discounts[size] = [0, *estimates]

    def probability(self, context: tuple, token: int) -> float:
        backoff_prob = (
            self.probability(context[1:], token) if context else 1 / self.n_outcomes
        )
        counts = self.followers[context]
        discounts = self.discounts[len(context) + 1]
        if not counts:
            return backoff_prob
        discounted_mass = sum(discounts[min(n, 3)] for n in counts.values())
        return (
            counts[token]
            - discounts[min(counts[token], 3)]
            + discounted_mass * backoff_prob
        ) / counts.total()


class ReferenceWittenBell:
    """Recursive reference implementation of a Witten-Bell byte trigram model."""

    def __init__(self, words: set[str]):
        self.followers = defaultdict(Counter)
        for word in words:
            for context, byte in self.steps(word):
                for start in range(3):
                    self.followers[context[start:]][byte] += 1

    @staticmethod
    def steps(word: str) -> list[tuple[bytes, int]]:
        padded = f"  {word} ".encode()
        return [(padded[n - 2 : n], padded[n]) for n in range(2, len(padded))]

    def probability(self, context: bytes, byte: int) -> float:
        backoff_prob = self.probability(context[1:], byte) if context else 1 / 256
        counts = self.followers[context]
        return (
            (counts[byte] + len(counts) * backoff_prob) / (counts.total() + len(counts))
            if counts
            else backoff_prob
        )

    def cost(self, word: str) -> float:
        return -sum(math.log(self.probability(*step)) for step in self.steps(word))


@pytest.mark.parametrize("order", [2, 3])
def test_sharded_perplexities_match_reference(spark, monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "TEXT_BYTES_PER_JOIN", 300)
    monkeypatch.setattr(kneser_ney, "SLICE_BYTES", 2000)
    rng = random.Random(0)
    train_texts = [*(generate_text(rng, rng.randrange(150)) for _ in range(60)), None]
    texts = [
        *train_texts[:5],
        *EDGE_CASE_TEXTS,
        generate_text(rng, 50, "oo"),
        generate_text(rng, 1500),
    ]
    model = KneserNey.fit(documents(spark, train_texts), order, vocabulary_size=60)

    def tokenize(text: str | None) -> tuple:
        return tuple(
            model.vocabulary.encode(Texts.of(pa.array([text or ""])))[0].tolist()
        )

    outcomes = range(END, model.vocabulary.n_ids)
    reference_model = ReferenceKneserNey(
        list(map(tokenize, train_texts)), order, len(outcomes)
    )
    context = tokenize(train_texts[0])[1:order]
    assert sum(
        reference_model.probability(context, token) for token in outcomes
    ) == pytest.approx(1)

    vocabulary = {token.decode() for token in model.vocabulary.tokens.to_pylist()}
    oov_model = ReferenceWittenBell(
        {word for text in train_texts for word in words_of(text)} - vocabulary
    )
    assert sum(
        oov_model.probability(b"ba", byte) for byte in range(256)
    ) == pytest.approx(1)

    def compute_oov_costs(text: str | None) -> list[float]:
        word_id_pairs = zip(words_of(text), tokenize(text)[1:-1], strict=True)
        return [
            oov_model.cost(word)
            for word, token_id in word_id_pairs
            if word not in vocabulary or token_id == UNKNOWN
        ]

    def compute_perplexity(text: str | None) -> float:
        ids = tokenize(text)
        token_probs = [
            reference_model.probability(ids[:n][1 - order :], ids[n])
            for n in range(1, len(ids))
        ]
        oov_cost = ids.count(UNKNOWN) * math.log(len(outcomes)) + sum(
            compute_oov_costs(text)
        )
        cross_entropy = (oov_cost - np.log(token_probs).sum()) / len(token_probs)
        return math.exp(min(cross_entropy, math.log(sys.float_info.max)))

    actual = model.perplexities(
        documents(spark, texts).withColumnRenamed("doc_id", "key")
    )
    expected = [compute_perplexity(text) for text in texts]
    assert [row[2] for row in collect_sorted_rows(actual)] == pytest.approx(
        expected, rel=1e-5
    )
    max_oov_costs = [max(compute_oov_costs(text), default=0) for text in texts]
    assert [row[3] for row in collect_sorted_rows(actual)] == pytest.approx(
        max_oov_costs, rel=1e-5
    )


def test_vocabulary_includes_all_frequent_words(spark):
    words = [f"w{n}" for n in range(70_000)] + ["long" * 20]
    model = KneserNey.fit(documents(spark, [" ".join(words)] * 5))
    assert {word.encode() for word in words} <= set(model.vocabulary.tokens.to_pylist())
    high_id_words = words[9000:10_000]
    docs = documents(
        spark, [" ".join(high_id_words), " ".join(reversed(high_id_words))]
    )
    seen, unseen = collect_sorted_rows(
        model.perplexities(docs.withColumnRenamed("doc_id", "key"))
    )
    assert seen[2] < 2 and unseen[2] > len(words)


def test_vocabulary_overflow_raises_instead_of_dropping_tokens(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "TOKEN_BITS", 3)
    with pytest.raises(ValueError, match="raise min_count"):
        KneserNey.fit(documents(spark, ["a b c d e"] * 5))


def test_quantiles_by_language_and_overall(spark):
    rows = (
        [("a", float(n)) for n in range(1, 101)]
        + [("b", 500.0)] * 99
        + [(None, 1000.0)]
    )
    actual = collect_sorted_rows(
        language_quantiles(table(spark, rows, "lang string, perplexity double"), 0.5)
    )
    assert [row[:2] for row in actual] == [(None, 200), ("a", 100), ("b", 99)]
    assert [row[2] for row in actual] == pytest.approx([100, 50, 500], rel=0.011)


def test_rejects_low_quality_and_keeps_clean_documents_on_edge_cases(spark):
    rng = random.Random(0)
    clean = [
        (n, generate_text(rng, 80, lang), lang)
        for n, lang in enumerate(["aa", "aa", "ii"] * 100)
    ]
    clean += [
        clean[0],
        (None, clean[1][1], None),
        (0, generate_text(rng, 100_000), "rare"),
        (1, "ba", ""),
    ]
    words = generate_text(rng, 80).split()
    low_quality = [
        " | ".join(words),
        "!! ".join(words).upper(),
        "ba " * 80,
        None,
        "",
        " ",
    ]
    rows = [(*row, True) for row in clean] + [
        (1000, text, "aa", False) for text in low_quality
    ]
    docs = table(
        spark, rows, "doc_id long, text string, lang string, is_clean boolean"
    ).coalesce(2)
    trusted_ids = table(
        spark, [*zip(range(200)), (0,), (None,), (5000,)], "doc_id long"
    )
    classified = classify_quality(
        with_clashing_columns(docs), trusted_ids, max_training_documents=100
    )
    actual = collect_sorted_rows(classified, "is_clean", "keep", "key")
    assert actual == sorted((is_clean, is_clean, "own key") for *_, is_clean in rows)


def test_rejects_gibberish_but_keeps_text_with_one_outlier_word(spark):
    rng = random.Random(0)

    # The gibberish and the key-like token are synthetic test data.
    def make_gibberish(alphabet: str, lengths: list[int]) -> str:
        return " ".join("".join(rng.choices(alphabet, k=length)) for length in lengths)

    clean = [generate_text(rng, 80) for _ in range(220)]
    clean += [
        generate_text(rng, 3),
        f"{generate_text(rng, 60)} {make_gibberish(string.hexdigits, [40])}",
    ]
    low_quality = [
        make_gibberish(string.ascii_lowercase, [4, 6, 8] * 30),
        make_gibberish(string.ascii_lowercase, [6] * 5),
        make_gibberish(string.ascii_lowercase, [60]),
        make_gibberish("asdfghjkl", [4, 6, 8] * 30),
        " ".join(
            "".join(rng.sample(w, len(w))) for w in clean[0].split() if w.isalpha()
        ),
        f"{generate_text(rng, 20)} {make_gibberish(string.ascii_lowercase, [5000])}",
    ]
    docs = documents(spark, clean + low_quality).selectExpr("*", "'aa' AS lang")
    classified = classify_quality(docs, spark.range(200).toDF("doc_id"))
    assert collect_sorted_rows(classified, "doc_id", "keep") == [
        (n, n < len(clean)) for n in range(docs.count())
    ]


def test_quality_verdicts_match_labels(spark, sample_tables):
    keep_by_doc_id = dict(
        collect_sorted_rows(
            queries.quality_verdicts(spark, sample_tables), "doc_id", "keep"
        )
    )
    labels = read_rows(sample_tables, "labels")
    high_quality_kept, low_quality_kept = (
        [keep_by_doc_id[row["doc_id"]] for row in labels if row["quality"] == n]
        for n in (1, 0)
    )
    assert np.mean(high_quality_kept) > 0.98 and np.mean(low_quality_kept) < 0.1
