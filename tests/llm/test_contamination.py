import random
import re

import numpy as np
import pytest

from shelfwright.llm.contamination import WuManber, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    with_clashing_columns,
)
from tests.samples import table
from tests.support import get_physical_plan, collect_sorted_rows

ITEM_SCHEMA = "item_id long, text string"


def brute_force_overlap(text: str | None, items: list[tuple], window: int) -> tuple:
    def tokenize(value: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(value))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        size = min(len(item), window)
        item_ngrams = {
            tuple(item[n : n + size]) for n in range(len(item) - size + 1)
        } - {()}
        for n in range(len(words)):
            if tuple(words[n : n + size]) in item_ngrams:
                hit_positions.update(range(n, n + size))
                matched_ids.add(item_id)
    contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return (
        len(words),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
        contaminated,
    )


@pytest.mark.parametrize("bytes_per_pass", [2**20, 150])
def test_overlap_matches_brute_force(spark, monkeypatch, bytes_per_pass):
    monkeypatch.setattr(
        "shelfwright.llm.contamination.BENCHMARK_BYTES_PER_PASS", bytes_per_pass
    )
    rng = random.Random(0)

    def make_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAbcéÉ7") + rng.choice(" ,_\n") for _ in range(n_words)
        )

    items = [(n, make_text(rng.randint(3, 12))) for n in range(20)]
    items += [(9, make_text(6)), (30, items[0][1]), (None, "x")]
    items += [(31, None), (32, "?"), (33, "same same")]
    texts = [
        *(make_text(rng.randrange(60)) for _ in range(200)),
        *EDGE_CASE_TEXTS,
        make_text(30_000),
    ] * 2
    docs = with_clashing_columns(documents(spark, texts))
    actual = find_contamination(docs, table(spark, items * 2, ITEM_SCHEMA), window=5)
    columns = "doc_id", "n_words", "hit_words", "item_ids", "contaminated"
    assert collect_sorted_rows(actual, *columns) == [
        (n, *brute_force_overlap(t, items, 5)) for n, t in enumerate(texts)
    ]


def test_flags_five_percent_overlap_without_shuffling_documents(spark):
    rows = [
        (0, "hit" + " other" * 19),
        (1, "hit" + " other" * 20),
        (None, "hit"),
        (None, "hit"),
    ]
    docs = table(spark, rows, "doc_id long, text string")
    items = table(spark, [(1, "HIT")], ITEM_SCHEMA)
    actual = find_contamination(docs, items)
    assert [
        flag for _, flag in collect_sorted_rows(actual, "doc_id", "contaminated")
    ] == [True] * 3 + [False]
    assert "Exchange" not in get_physical_plan(actual)
    assert find_contamination(docs, items.limit(0)).filter("n_hit > 0").isEmpty()


def test_shift_table_prunes_most_candidate_positions():
    words = np.random.default_rng(0).integers(0, 1000, 100_000)
    matcher = WuManber(
        np.array([words[n : n + 13] for n in (0, 5000, len(words) - 13)])
    )
    assert sorted(matcher.find(words)[0]) == [0, 5000, len(words) - 13]
    assert len(matcher.candidate_ends(words)) < 10
