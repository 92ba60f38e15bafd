"""All credentials in this file are synthetic test data."""

import random
import re
import string

import pytest
from pyspark.sql.functions import col, exp, lit

from shelfwright.llm import queries
from shelfwright.llm.secret_scan import (
    SecretModel,
    find_secrets,
    build_training_samples,
    redact,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    sha256,
    with_clashing_columns,
)
from tests.samples import table
from tests.support import get_physical_plan, collect_sorted_rows

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def find_regex_spans(text: str | None) -> list[tuple]:
    rules = [
        ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span(group))
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [generate_text(rng, 100) for _ in range(10)]
    return SecretModel.fit(
        build_training_samples(documents(spark, [*texts, *EDGE_CASE_TEXTS]))
    )


def scan(spark, model, texts) -> list[list[tuple]]:
    secrets_df = find_secrets(with_clashing_columns(documents(spark, texts)), model)
    assert not re.search("Python|Arrow", get_physical_plan(secrets_df))
    return [
        list(map(tuple, spans))
        for _, spans in collect_sorted_rows(secrets_df, "doc_id", "secrets")
    ]


def test_regex_spans_match_python_reference(spark, model):
    rng = random.Random(0)
    parts = "token ToKeN api_key apikey passwd ſecret = : ' \" abc 0123456789ab 😀 é".split()
    parts += [" ", "\n", "AKIA", "ABCDEFGH", "token=", "secret: ", "to\u212aen"]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token:token:abcdefg",
        "token=" + "a" * 24,
        "😀 token=abcdef " * 20_000,
    ]
    actual = [
        [span for span in spans if span[0] != "markov"]
        for spans in scan(spark, model, texts)
    ]
    assert actual == [find_regex_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_markov_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = string.ascii_letters + string.digits, string.ascii_uppercase + "234567"
    keys = ["".join(rng.choices(alphabet, k=32)) for alphabet in alphabets * 100]
    actual = scan(spark, model, [f"é {key}." for key in keys])
    assert actual.count([("markov", 2, 34)]) >= 0.95 * len(keys)
    identifiers = """
        calculateInvoiceTotalAmount internationalization MAXIMUM_RECURSION_DEPTH
        usr/share/doc/python3/examples release-notes-2021-spring AbstractSingletonProxyFactoryBean
        banalamatakarasaanal
    """.split()
    assert scan(spark, model, identifiers) == [[]] * len(identifiers)


def test_likelihood_ratio_matches_hand_computed_value(spark):
    rows = [
        ("ab", True),
        ("ab", True),
        ("b", False),
        (None, True),
        ("a", None),
        ("", False),
    ]
    samples = table(spark, rows, "sample string, is_secret boolean")
    log_ratio = SecretModel.fit(samples, smoothing=1).log_likelihood_ratio(lit("ab"))
    secret_likelihood = (3 / 69) * (3 / 69)
    identifier_likelihood = (1 / 68) * (1 / 67)
    actual = spark.range(1).select(exp(log_ratio)).first()[0]
    assert actual == pytest.approx(secret_likelihood / identifier_likelihood, rel=1e-3)
    assert not any(SecretModel.fit(samples.filter("is_secret")).log_ratios)


def test_redacts_overlapping_secrets_with_one_marker(spark, model):
    texts = [
        None,
        "",
        "plain",
        f"😀 token = 'x{'0f' * 14}y', AKIA{'Z' * 16}",
        "secret:abcdef end",
    ]
    secrets_df = find_secrets(documents(spark, texts), model)
    redacted = collect_sorted_rows(
        secrets_df.select("doc_id", redact(col("text"), col("secrets"), "#"))
    )
    assert [text for _, text in redacted] == [
        *texts[:3],
        "😀 token = '#', #",
        "secret:# end",
    ]


def test_secret_findings_match_reference_on_sample_tables(spark, sample_tables):
    def build_expected_row(doc: dict) -> tuple:
        spans = find_regex_spans(doc["text"])
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return (
            doc["doc_id"],
            *counts,
            sha256(",".join(":".join(map(str, s)) for s in spans)),
        )

    actual = collect_sorted_rows(queries.secret_findings(spark, sample_tables))
    assert [row[:5] for row in actual] == sorted(
        map(build_expected_row, read_rows(sample_tables))
    )
    assert sum(sha256(row[5]) != row[4] for row in actual) <= 0.01 * len(actual)


def test_secret_findings_match_hand_computed_spans(spark, tmp_path):
    expected_spans = {
        None: "",
        "token=abcde " + "a" * 23 + " AKIA" + "Z" * 15: "",
        "😀\0'Api_Key' : 'a.b=c-'": "assign:15:21",
        "token:token:abcdefg": "",
        "PASSWD=AKIA" + "0" * 24: "assign:7:35,access:7:35,hex:11:35",
        "é\r\nsecret=" + "f" * 24 + " " + "f" * 24: "assign:10:34,hex:10:34,hex:35:59",
    }
    documents(spark, list(expected_spans)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = [
        row[1:5]
        for row in collect_sorted_rows(queries.secret_findings(spark, str(tmp_path)))
    ]
    kinds = "assign", "access", "hex"
    assert actual == [
        (*map(spans.count, kinds), sha256(spans)) for spans in expected_spans.values()
    ]
