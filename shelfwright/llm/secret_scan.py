"""Detect and redact credentials using only built-in Spark SQL functions.

Three regexes match known secret formats. Other long tokens are classified by two character-level
Markov chains, one trained on random strings and one on ordinary identifiers.
"""

import math
import operator
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    initcap,
    lit,
    log2,
    lower,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from shelfwright.llm.frames import bounded_sample, let
from shelfwright.llm.texts import whole_text

# Kind -> (regex, secret capture group, minimum secret length). The group must end the match.
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
MODEL_KIND = "markov"
KINDS = (*PATTERNS, MODEL_KIND)

# Valid token characters. Markov state 0 represents the start of a token or any other character.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
N_STATES = len(ALPHABET) + 1

# Common words in source code identifiers.
IDENTIFIER_WORDS = """
    abstract access account adapter add address application array async attribute author backup
    base batch block body buffer build button cache callback change check child class client close
    column command common component config connection content context controller copy count create
    current custom data database date debug default delete dependency description directory display
    document download element enable engine entry error event exception execute export factory field
    file filter find folder format frame from function get global group handler header helper http
    image import index input insert instance interface item java job join json key label layout
    length level library limit link list load local lock log main manager map maximum memory message
    method minimum model module name network new next node number object offset open option order
    output package page parameter parse path payment policy pool process product project property
    provider public query queue read record register remove request resource response result retry
    review row schema search select server service session set settings size source start state
    status stream string style system table target task template test text thread timeout type
    update user util validate value version view width window with worker write year zone
""".split()


@dataclass(frozen=True)
class SecretModel:
    """Transition log ratios: ln P(next | previous, random) - ln P(next | previous, identifier)."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame, smoothing: float = 0.5) -> "SecretModel":
        """Train both Markov chains on the `sample` strings, labelled by the boolean `is_secret`.

        Rows with nulls are skipped and duplicate rows are counted. If either class is missing, all
        ratios are zero and the model detects nothing. At most 2 x 67 x 67 counts are collected.
        """
        transitions = samples.select(
            "is_secret", explode(_transitions(col("sample"))).alias("move")
        )
        counts = Counter()
        for is_secret, transition, n in (
            transitions.dropna().groupBy("is_secret", "move").count().collect()
        ):
            counts[bool(is_secret), transition] = n
        if len({is_secret for is_secret, _ in counts}) < 2:
            counts.clear()
        totals = Counter()
        for (is_secret, transition), n in counts.items():
            totals[is_secret, transition // N_STATES] += n

        def log_probability(is_secret: bool, transition: int) -> float:
            total = totals[is_secret, transition // N_STATES] + smoothing * N_STATES
            return math.log((counts[is_secret, transition] + smoothing) / total)

        transition_ids = range(N_STATES**2)
        return cls(
            tuple(
                log_probability(True, t) - log_probability(False, t)
                for t in transition_ids
            )
        )

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio of `token` (random string vs. identifier), in nats."""
        ratios_csv = ",".join(f"{ratio:.4f}" for ratio in self.log_ratios)
        ratios = split(lit(ratios_csv), ",").cast("array<double>")
        return aggregate(_transitions(token), lit(0.0), lambda acc, t: acc + ratios[t])


def build_training_samples(
    docs: DataFrame, max_documents: int = 100, n_generated: int = 6_000
) -> DataFrame:
    """Build (`sample`, `is_secret`) training rows for an unlabelled corpus.

    Positive samples are `n_generated` digests in common key encodings. Negative samples come from
    `n_generated` synthetic identifiers and the short tokens of up to `max_documents` documents.
    Tokens are used both individually and joined into identifiers, so that the corpus's own
    languages are not flagged as secrets.
    """
    ids = docs.sparkSession.range(n_generated, numPartitions=1)
    digest = sha2(col("id").cast("string"), 384)
    base64 = F.base64(unhex(digest))
    alphanumeric = translate(base64, "+/", "")
    url_safe = translate(base64, "+/", "-_")
    keys = array(
        digest, base64, url_safe, alphanumeric, upper(alphanumeric), lower(alphanumeric)
    )
    secrets = ids.select(substring(_pick(keys, col("id")), 1, 32).alias("sample"))

    vocabulary = split(lit(" ".join(IDENTIFIER_WORDS)), " ")
    name_parts = array(*(_pick(vocabulary, F.hash("id", lit(i))) for i in range(3)))
    sampled_docs = bounded_sample(docs.select("doc_id", "text"), max_documents).select(
        regexp_replace(whole_text(), PATTERNS["assign"][0], " ").alias("text")
    )
    short_token = (
        f"(?<!{TOKEN_CHARACTER}){TOKEN_CHARACTER}{{1,15}}(?!{TOKEN_CHARACTER})"
    )
    phrase = explode(
        regexp_extract_all("text", lit(f"{short_token}(?: {short_token}){{0,2}}"), 0)
    )
    phrases = sampled_docs.select(phrase.alias("phrase")).select(
        split("phrase", " ").alias("parts")
    )
    negatives = phrases.union(ids.select(name_parts)).select(
        explode(array_append("parts", _as_identifier(col("parts")))).alias("sample")
    )
    return secrets.withColumn("is_secret", lit(True)).union(
        negatives.select("*", lit(False))
    )


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_length: int = 16,
    min_ratio: float = 10.0,
    min_ratio_per_character: float = 0.3,
) -> DataFrame:
    """Add a `secrets` column containing an array of (`kind`, `start`, `end`) spans.

    Offsets are in code points, zero-based and end-exclusive. Spans are sorted by start, then by
    `KINDS` order, and different kinds may overlap. They include the regex matches and any other
    token of at least `min_length` characters whose log-likelihood ratio meets both thresholds.
    Null or empty text produces an empty array.
    """
    text = whole_text()

    def find_spans(
        pattern: str, group: int, predicate: Callable[[Column], Column]
    ) -> Column:
        matches = F.filter(
            _find_matches(text, pattern, group), lambda match: predicate(match["value"])
        )
        return transform(matches, _pack_span)

    def looks_random(token: Column) -> Column:
        threshold = greatest(lit(min_ratio), F.length(token) * min_ratio_per_character)
        return model.log_likelihood_ratio(token) >= threshold

    def has_min_length(length: int) -> Callable[[Column], Column]:
        return lambda value: F.length(value) >= length

    regex_spans = [
        find_spans(regex, group, has_min_length(n))
        for regex, group, n in PATTERNS.values()
    ]
    model_spans = find_spans(f"{TOKEN_CHARACTER}{{{min_length},}}", 0, looks_random)
    by_kind = let(
        array(*regex_spans),
        lambda spans: concat(spans, array(array_except(model_spans, flatten(spans)))),
    )
    ranked = transform(
        by_kind, lambda spans, i: transform(spans, lambda s: _unpack_span(s, i))
    )
    secrets = transform(
        sort_array(flatten(ranked)),
        lambda span: struct(
            lit(list(KINDS))[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return docs.withColumn("secrets", secrets)


def redact(text: Column, secrets: Column, marker: str = "[SECRET]") -> Column:
    """Replace the `secrets` spans in `text` with `marker`, merging overlapping spans.

    Text without secrets, including null text, is returned unchanged.
    """

    def rebuild_text(characters: Column, spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            start = span["start"]
            return when(
                start >= prev_end, concat(slice_text(prev_end, start), lit(marker))
            )

        tail = slice_text(element_at(max_ends, -1), size(characters))
        return concat(array_join(transform(spans, build_segment), ""), tail)

    def replace_spans(spans: Column) -> Column:
        max_ends = _prefix_scan(transform(spans, lambda span: span["end"]), greatest)
        # Arrays offer constant-time access, whereas slicing a string scans it from the start.
        characters = split(whole_text(text), "")
        bindings = struct(characters.alias("characters"), max_ends.alias("covered"))
        redacted = let(
            bindings, lambda b: rebuild_text(b["characters"], spans, b["covered"])
        )
        return when(size(spans) > 0, redacted).otherwise(text)

    return let(secrets, replace_spans)


def _find_matches(text: Column, pattern: str, group: int) -> Column:
    """Return (`value`, `end`) per match, deriving `end` from cumulative match and gap lengths."""

    def add_offsets(matches: Column) -> Column:
        search_text = when(size(matches) > 0, text).otherwise("")
        gaps = F.slice(split(search_text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return zip_with(
            matches,
            _prefix_scan(lengths, operator.add),
            lambda match, end: struct(
                (regexp_extract(match, pattern, group) if group else match).alias(
                    "value"
                ),
                end.alias("end"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _pack_span(match: Column) -> Column:
    """Pack a span into a long, as `array_except` hashes numbers but compares structs pairwise."""
    start = match["end"] - F.length(match["value"])
    return shiftleft(start.cast("long"), 32) + match["end"]


def _unpack_span(span: Column, rank: Column) -> Column:
    start = shiftright(span, 32).cast("int")
    end = (span % 2**32).cast("int")
    return struct(start.alias("start"), rank.alias("rank"), end.alias("end"))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative numbers in O(n log n) by stride doubling."""

    def scan_step(totals: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            totals,
            lambda total, i: combine(total, coalesce(get(totals, i - stride), lit(0))),
        )

    def scan(numbers: Column) -> Column:
        steps = sequence(lit(0), log2(size(numbers) + 1).cast("int"))
        return aggregate(steps, numbers, scan_step)

    return let(values, scan)


def _transitions(token: Column) -> Column:
    """Encode each character's state transition as `previous * N_STATES + next`."""
    characters = F.filter(split(token, ""), lambda character: character != "")
    return let(
        transform(characters, lambda character: position(character, lit(ALPHABET))),
        lambda states: transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * N_STATES + state,
        ),
    )


def _pick(choices: Column, index: Column) -> Column:
    return choices[pmod(index, size(choices)).cast("int")]


def _as_identifier(parts: Column) -> Column:
    """Join words into an identifier, using a common naming convention selected by hash."""
    snake = array_join(parts, "_")
    pascal = array_join(transform(parts, lambda part: initcap(part)), "")
    numbered = concat_ws("_", snake, pmod(xxhash64(parts), lit(3000)).cast("string"))
    kebab = array_join(parts, "-")
    path = array_join(parts, "/")
    styles = array(snake, upper(snake), pascal, pascal, numbered, kebab, path)
    return _pick(styles, F.hash(parts))
