import random
from collections import defaultdict

import pytest

from shelfwright.llm.repeats import remove_repeats, find_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.samples import table
from tests.support import collect_sorted_rows

SPAN_COLUMNS = "doc_id", "start_word", "end_word", "is_first"


def brute_force_repeats(texts: list, min_words: int) -> list[tuple]:
    ngram_positions = defaultdict(list)
    for doc_id, words in enumerate(map(words_of, texts)):
        for n in range(len(words) - min_words + 1):
            ngram_positions[tuple(words[n : n + min_words])].append((doc_id, n))
    covered = defaultdict(set)
    for positions in ngram_positions.values():
        for doc_id, n in positions if positions[0][0] != positions[-1][0] else ():
            covered[doc_id, doc_id == positions[0][0]].update(range(n, n + min_words))
    spans = []
    for (doc_id, is_first), words in covered.items():
        starts = sorted(n for n in words if n - 1 not in words)
        ends = sorted(n + 1 for n in words if n + 1 not in words)
        spans += [(doc_id, start, end, is_first) for start, end in zip(starts, ends)]
    return sorted(spans)


@pytest.mark.parametrize(
    "anchor_words, block_rows", [(3, "10000"), (1, "150"), (7, "300")]
)
def test_repeated_spans_match_brute_force_across_batch_sizes(
    spark, with_settings, anchor_words, block_rows
):
    with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": block_rows})
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(80))) for _ in range(150)]
    texts += [*EDGE_CASE_TEXTS, "a " * 40, "a\n" * 9, "x y " * 30]
    spans_df = find_repeated_spans(documents(spark, texts), 8, anchor_words)
    assert collect_sorted_rows(spans_df, *SPAN_COLUMNS) == brute_force_repeats(texts, 8)


def test_finds_frequent_passage_and_long_duplicate(spark, as_if_large):
    rng = random.Random(0)
    passage = generate_text(rng, 50)
    too_short = generate_text(rng, 49)
    long_text = generate_text(rng, 30_000)
    middles = enumerate([passage, too_short, ""] * 100)
    texts = [
        f"{generate_text(rng, 30)} <{n} {middle} {n}> {generate_text(rng, 30)}"
        for n, middle in middles
    ]
    texts += [long_text, f"new {long_text}"]
    actual = collect_sorted_rows(
        find_repeated_spans(documents(spark, texts)), *SPAN_COLUMNS
    )
    passage_spans = [(n, 31, 81, n == 0) for n in range(0, 300, 3)]
    assert actual == [*passage_spans, (300, 0, 30_000, True), (301, 1, 30_001, False)]


def test_remove_repeats_handles_nulls_and_duplicate_ids(spark):
    rows = [
        (1, "a b c d", "a b c d"),
        (2, " x a b\tc d\ny a b c", " x y "),
        (2, "b c d", ""),
        (3, "p q r", "p q r"),
        (3, "p q r", "p q r"),
        (4, None, None),
        (None, "a b c", "a b c"),
    ]
    docs = with_clashing_columns(
        table(spark, rows, "doc_id int, text string, wanted string")
    )
    deduplicated_df = remove_repeats(docs, find_repeated_spans(docs, 3, 2))
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text"
    ) == collect_sorted_rows(docs, "doc_id", "wanted")
