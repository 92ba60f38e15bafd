"""End-to-end query and pipeline tests. The injected passages and credentials are synthetic."""

import pickle
import random
import subprocess
import sys

import duckdb
import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer

import corpus_pipeline
from shelfwright.llm import queries, queries_sql
from shelfwright.llm.frames import read_table, tokenizer_file
from shelfwright.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_table, collect_sorted_rows

QUERIES = [
    queries.secret_findings,
    queries.repeated_passages,
    queries.language_predictions,
    queries.benchmark_overlap,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.token_digests,
    queries.document_likelihoods,
    queries.near_duplicate_components,
    corpus_pipeline.run,
]

LOAD_WITHOUT_PACKAGE = """
import pickle, sys
import pyspark.core.broadcast
pyspark.core.broadcast._from_id = int
sys.modules["shelfwright"] = None
for command in pickle.load(sys.stdin.buffer):
    pickle.loads(command)
"""


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP_SQL),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES_SQL),
    ],
    ids=["benchmark_overlap", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, sample_tables, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_tables}/{name}.parquet'"
            )
        expected = connection.sql(sql).to_arrow_table()
    assert_same_table(query(spark, sample_tables).toArrow(), expected)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows_and_tasks_deserialize_without_package(
    spark, tmp_path, monkeypatch, query
):
    payloads, original_dumps = [], cloudpickle.dumps

    def recording_dumps(*args, **kwargs) -> bytes:
        payloads.append(original_dumps(*args, **kwargs))
        return payloads[-1]

    monkeypatch.setattr(cloudpickle, "dumps", recording_dumps)
    assert query(spark, write_corpus(tmp_path, [], [], [])).collect() == []
    worker_command = [sys.executable, "-c", LOAD_WITHOUT_PACKAGE]
    subprocess.run(worker_command, input=pickle.dumps(payloads), check=True)


def test_pipeline_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    clean = [generate_text(rng, 300) for _ in range(120)]
    benchmark_text = generate_text(rng, 40)
    secret_template = (
        f"{generate_text(rng, 300)} password: {{}} {generate_text(rng, 9)}"
    )
    injected = [
        " | ".join(clean[0].split()),
        clean[1].replace(" ", "  "),
        f"{generate_text(rng, 200)} {benchmark_text}",
        secret_template.format("hunter2hunter2"),
        *EDGE_CASE_TEXTS[:3],
        generate_text(rng, 60_000),
    ]
    labels = [(n, 1, None) for n in range(100)] + [
        (120, 0, 0),
        (None, 1, 1),
        (101, None, 0),
    ]
    data_dir = write_corpus(
        tmp_path, clean + injected, labels, [(1, benchmark_text), (None, None)]
    )
    docs = read_table(spark, data_dir, "documents")
    docs = with_clashing_columns(docs.union(docs.filter("doc_id = 7")))

    expected_ids = [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
    expected_dtypes = docs.dtypes
    dropped_ids_by_stage = [[120, 124, 125, 126], [7, 121], [122], []]
    for (name, apply_stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_ids_by_stage, strict=True
    ):
        docs = materialize(apply_stage(spark, docs, data_dir), name)
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert docs.dtypes == expected_dtypes
        assert collect_sorted_rows(docs, "doc_id", "keep") == [
            (doc_id, "own keep") for doc_id in expected_ids
        ]

    tokenizer = Tokenizer.from_file(tokenizer_file(queries.BPE_FILE))
    encoded = corpus_pipeline.encode_tokens(spark, docs, data_dir)
    texts = [*clean, secret_template.format("[SECRET]"), injected[-1]]
    expected = [
        (doc_id, text, len(text), tokenizer.encode(text).ids)
        for doc_id, text in zip(expected_ids, texts)
    ]
    assert collect_sorted_rows(encoded, "doc_id", "text", "n_chars", "ids") == expected
