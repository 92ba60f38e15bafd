"""Toxicity scoring with a learned lexicon, fuzzy matching and context weighting."""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, length, when

from shelfwright.llm.arrays import to_list_array, run_offsets
from shelfwright.llm.frames import bounded_sample, with_struct_fields
from shelfwright.llm.fuzzy import FuzzyLexicon
from shelfwright.llm.texts import Columns, Texts, Words, map_texts, share, make_text_udf
from shelfwright.scratch import materialize

# Characters used to obfuscate letters within a word.
MASKS = b"*@$!"
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum() and c not in MASKS)
MAX_TERM_LENGTH = 40

# Context window size, in words on each side of a term.
CONTEXT_WORDS = 6
# Markers of reported speech and direct address in English, German, French and Spanish.
REPORTING_WORDS = frozenset(
    "said says wrote called calling quote quoted word term slur insult "
    "sagte schrieb nannte wort begriff dit écrit appelé mot terme "
    "dijo escribió llamó palabra término".encode().split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dein bist tu toi vous tú eres usted".encode().split()
)
# Evidence multipliers for each context type.
QUOTED, REPORTED, ADDRESSED = 0.2, 0.5, 1.25

# Minimum log-likelihood ratio (versus the word being harmless) for inclusion in the lexicon.
MIN_SIGNIFICANCE = 8.0
# A word's evidence is its lift in the log odds of toxicity in excess of this threshold.
MIN_LIFT = 2.0
# Evidence assigned to caller-supplied seed terms.
SEED_EVIDENCE = 5.0
# Fraction of a term's document counts used as a prior for its unseen misspellings.
MISSPELLING_SHARE = 0.1
MAX_SPELLINGS = 200_000
MAX_CACHED_WORDS = 500_000

# Mean and precision of the Gaussian prior on the weights of `Lexicon.features`.
PRIOR_WEIGHTS = (-3.0, 0.5, 0.5, 0.5, 0.0)
PRIOR_STRENGTH = 2.0
SLICE_BYTES = 2**22

_OPEN_QUOTE = re.compile(rb'(?<![\w.,!?])"[^"]*$')


@dataclass
class Lexicon:
    """Toxic terms and the evidence scores of the words that match them.

    `by_spelling` scores the terms and similar words with enough labeled data, including harmless
    ones. Any other match falls back to its term's misspelling score in `by_term`.
    """

    matcher: FuzzyLexicon
    by_spelling: dict[str, float]
    by_term: dict[str, float]
    _cache: dict[bytes, float] = field(default_factory=dict)

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and context-weighted evidence of words with nonzero evidence."""
        if len(self._cache) > MAX_CACHED_WORDS:
            self._cache.clear()
        spellings, indices = words.distinct()
        spellings, cache = list(Texts.of(spellings)), self._cache
        cache.update(
            {word: self._evidence(word) for word in spellings if word not in cache}
        )
        evidence = np.array([cache[word] for word in spellings])[indices]
        hits = np.flatnonzero(evidence)
        return hits, evidence[hits] * [
            context_score(words, hit) for hit in hits.tolist()
        ]

    def features(
        self, words: Words, hits: np.ndarray, evidence: np.ndarray
    ) -> np.ndarray:
        """Build per-text features: intercept, top two hits, log total evidence and log length."""
        n_texts = len(words.texts)
        text_ids = words.owners[hits]
        order = np.lexsort([-evidence, text_ids])
        ranks = np.arange(len(hits)) - np.searchsorted(text_ids, text_ids)
        top = [
            np.bincount(text_ids, evidence[order] * (ranks == n), n_texts)
            for n in (0, 1)
        ]
        log_total = np.log1p(np.bincount(text_ids, evidence, n_texts))
        # Length only matters when there are hits, since long texts get more spurious matches.
        log_length = np.log1p(words.counts / 100) * (log_total > 0)
        return np.column_stack([np.ones(n_texts), *top, log_total, log_length])

    def _evidence(self, word: bytes) -> float:
        spelling = word.strip(MASKS).decode()
        match = self.matcher.match(spelling)
        return self.by_spelling.get(spelling, self.by_term[match[1]]) if match else 0.0


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression weights for its features."""

    lexicon: Lexicon
    weights: np.ndarray

    def score(self, texts: Texts) -> Columns:
        words = split_words(texts)
        hits, evidence = self.lexicon.hits(words)
        matches = Words(words.texts, words.starts[hits], words.ends[hits]).to_arrow()
        return {
            "score": _sigmoid(
                self.lexicon.features(words, hits, evidence) @ self.weights
            ),
            "toxic_words": to_list_array(
                matches.cast(pa.string()), words.owners[hits], len(texts)
            ),
        }


def split_words(texts: Texts) -> Words:
    """Lowercase the texts, normalize their quotation marks and split them into words."""
    normalized = pc.utf8_lower(texts.to_arrow().view(pa.large_string()))
    normalized = pc.replace_substring_regex(normalized, "[“”„«»]", '"')
    normalized = pc.replace_substring_regex(
        normalized, r"[\x{A0}¡¿\x{2000}-\x{206F}\x{3000}-\x{3002}]", " "
    )
    return Texts.of(normalized).words(SEPARATORS)


def context_score(words: Words, hit: int) -> float:
    """Return a hit's multiplier: below 1 if quoted or reported, above 1 if directed at someone."""
    text_id = words.owners[hit]
    data = words.texts.data
    first = hit - CONTEXT_WORDS - 1
    last = hit + CONTEXT_WORDS + 1
    start = (
        words.ends[first]
        if first >= words.offsets[text_id]
        else words.texts.offsets[text_id]
    )
    end = (
        words.starts[last]
        if last < words.offsets[text_id + 1]
        else words.texts.offsets[text_id + 1]
    )
    before = data[start : words.starts[hit]]
    after = data[words.ends[hit] : end]
    context = set(re.findall(rb"[\w\x80-\xff]+", before + b" " + after))
    score = REPORTED if context & REPORTING_WORDS else 1.0
    if b'"' in after and _OPEN_QUOTE.search(before):
        return score * QUOTED
    return score * ADDRESSED if context & SECOND_PERSON_WORDS else score


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = (),
    max_documents: int = 20_000,
    max_terms: int = 2000,
) -> ToxicityModel:
    """Fit a model on up to `max_documents` documents labeled in `labels` (`doc_id`, `toxic`).

    The lexicon contains `seed_terms` and the `max_terms` words most associated with label 1. The
    regression is fitted on a 25% holdout with a lexicon learned from the remaining texts, so its
    weights reflect how well terms generalize. Null ids and labels are skipped. Identical texts are
    deduplicated and treated as toxic if any of their labels is. Without labels, the model falls
    back to the seed terms and prior weights.
    """
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sampled_labels = broadcast(bounded_sample(valid_labels, max_documents))
    sample = (
        docs.select("doc_id", "text").join(sampled_labels, "doc_id").groupBy("text")
    )
    sample = sample.agg(
        F.max("toxic").alias("toxic"), (F.hash("text") % 4 == 0).alias("held_back")
    )
    sample = materialize(sample, "toxicity-sample")
    n_toxic, n_total = sample.agg(count_if("toxic"), count("*")).first()
    frequencies = materialize(_document_frequencies(sample), "word-frequencies")

    def fit_lexicon(df: DataFrame) -> Lexicon:
        word_counts = (
            df.groupBy("word").sum("toxic", "clean").toDF("word", "toxic", "clean")
        )
        return _learn_lexicon(
            word_counts, (n_toxic + 1) / (n_total + 2), seed_terms, max_terms
        )

    train_lexicon = fit_lexicon(frequencies.filter("NOT held_back"))
    weights = _fit_weights(sample.filter("held_back"), train_lexicon)
    return ToxicityModel(fit_lexicon(frequencies), weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the toxicity probability `score` and the `toxic_words` that contributed to it.

    Only `text` is read. A null or empty text scores the same as any text without toxic words.
    """
    shared_model = share(docs.sparkSession, model)
    schema = "score double, toxic_words array<string>"
    score_udf = make_text_udf(
        lambda texts: shared_model.value.score(texts), schema, SLICE_BYTES
    )
    return with_struct_fields(docs, score_udf("text"))


def _document_frequencies(sample: DataFrame) -> DataFrame:
    """Count the `toxic` and `clean` texts containing each `word`, grouped by `held_back`."""

    def count_documents(texts: Texts, batch: pa.RecordBatch) -> Columns:
        words = split_words(texts)
        tokens = pc.utf8_trim(
            words.to_arrow().cast(pa.string()), MASKS.decode()
        ).dictionary_encode()
        pairs = np.sort(tokens.indices.to_numpy().astype(np.int64) << 32 | words.owners)
        word_ids, text_ids = np.divmod(pairs[run_offsets(pairs)[:-1]], 2**32)
        bins = word_ids * 2 + np.asarray(batch["held_back"])[text_ids]
        n_total = np.bincount(bins)
        n_toxic = np.bincount(bins, np.asarray(batch["toxic"])[text_ids])
        nonempty_bins = np.flatnonzero(n_total)
        return {
            "word": tokens.dictionary.take(nonempty_bins // 2),
            "held_back": nonempty_bins % 2 == 1,
            "toxic": n_toxic[nonempty_bins],
            "clean": (n_total - n_toxic)[nonempty_bins],
        }

    schema = "word string, held_back boolean, toxic int, clean int"
    counts = map_texts(sample, count_documents, schema, SLICE_BYTES)
    valid_counts = counts.filter(length("word").between(1, MAX_TERM_LENGTH))
    return (
        valid_counts.groupBy("word", "held_back")
        .sum("toxic", "clean")
        .toDF(*counts.columns)
    )


def _learn_lexicon(
    words: DataFrame, base_rate: float, seeds: Sequence[str], max_terms: int
) -> Lexicon:
    """Learn a lexicon from per-word `toxic` and `clean` text counts and the toxic `base_rate`."""

    def lift(toxic, clean, log=math.log):
        return log((toxic + base_rate) / (clean + 1 - base_rate)) - math.log(
            base_rate / (1 - base_rate)
        )

    toxic, clean = col("toxic"), col("clean")
    significance = sum(
        when(n > 0, n * F.log(n / (toxic + clean) / expected)).otherwise(0.0)
        for n, expected in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    candidates = words.filter(significance >= MIN_SIGNIFICANCE)
    candidates = candidates.filter(lift(toxic, clean, F.log) > MIN_LIFT)
    terms = candidates.orderBy(significance.desc(), "word").take(max_terms)
    seeds = dict.fromkeys((seed.lower() for seed in seeds if seed), SEED_EVIDENCE)
    matcher = FuzzyLexicon([*(term.word for term in terms), *seeds])

    def match_terms(spellings: Texts) -> Columns:
        matches = (matcher.match(spelling.decode()) for spelling in spellings)
        return {"term": [match and match[1] for match in matches]}

    matched = with_struct_fields(
        words, make_text_udf(match_terms, "term string")("word")
    ).dropna()
    by_spelling = {}
    unseen = defaultdict(lambda: np.zeros(2))
    for word, *counts, term in matched.orderBy((toxic + clean).desc(), "word").take(
        MAX_SPELLINGS
    ):
        if sum(counts) > 1:
            by_spelling[word] = max(lift(*counts) - MIN_LIFT, 0.0)
        # Estimate the counts of unseen spellings from those that occur exactly once.
        unseen[term] += np.multiply(
            counts, MISSPELLING_SHARE if word == term else sum(counts) == 1
        )
    by_term = {
        term.word: max(lift(*unseen[term.word]) - MIN_LIFT, 0.0) for term in terms
    }
    return Lexicon(matcher, by_spelling | seeds, by_term | seeds)


def _fit_weights(sample: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Fit a logistic regression with a Gaussian prior on the sample's lexicon features."""

    def extract_features(texts: Texts, batch: pa.RecordBatch) -> Columns:
        words = split_words(texts)
        features = lexicon.features(words, *lexicon.hits(words))
        return {"features": features.tolist(), "toxic": batch["toxic"]}

    schema = "features array<double>, toxic double"
    table = map_texts(sample, extract_features, schema, SLICE_BYTES).toArrow()
    prior = np.array(PRIOR_WEIGHTS)
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(prior))
    # A fixed bound on the Hessian guarantees monotonic ascent (Böhning and Lindsay, 1988).
    step = np.linalg.inv(
        features.T @ features / 4 + PRIOR_STRENGTH * np.eye(len(prior))
    )
    weights, labels = prior, table["toxic"].to_numpy()
    for _ in range(2000):
        residuals = labels - _sigmoid(features @ weights)
        weights = weights + step @ (
            features.T @ residuals - PRIOR_STRENGTH * (weights - prior)
        )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
