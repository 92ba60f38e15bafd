import random
from itertools import product

import numpy as np
import pytest
import xxhash

from shelfwright.llm import hamming, queries
from shelfwright.llm.simhash import drop_near_duplicates, simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    read_rows,
    with_clashing_columns,
    words_of,
)
from tests.samples import table
from tests.support import collect_sorted_rows


def plain_simhash(text: str | None) -> int:
    words = words_of(ascii_lower(text))
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    return sum(
        1 << n for n, votes in enumerate(bits.sum(axis=0)) if 2 * votes > len(hashes)
    )


def reference_connected_components(adjacency: np.ndarray) -> list[int]:
    labels = np.arange(len(adjacency))
    while (
        labels
        != (next_labels := np.where(adjacency, labels, len(adjacency)).min(axis=1))
    ).any():
        labels = next_labels
    return labels.tolist()


def hamming_adjacency(codes: np.ndarray, max_distance: int) -> np.ndarray:
    return np.bitwise_count((codes[:, None] ^ codes).view(np.uint64)) <= max_distance


def make_clustered_codes() -> np.ndarray:
    """Generate pairs near the distance limit, a long chain, and a dense cluster varying in only 12 bits."""
    rng = random.Random(0)

    def flip_random_bits(code: int, n_bits: int) -> int:
        return code ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    codes = [rng.getrandbits(64) for _ in range(300)]
    codes += [flip_random_bits(code, rng.randint(1, 7)) for code in codes]
    codes += [codes[0] ^ rng.getrandbits(12) for _ in range(300)] + [0, 2**64 - 1]
    for _ in range(50):
        codes.append(flip_random_bits(codes[-1], 4))
    return np.unique(np.array(codes, np.uint64).view(np.int64))


def test_simhash_matches_reference(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, n) for n in (2, 3, 4, 5, 6, 50, 200_000)),
    ]
    actual = collect_sorted_rows(
        documents(spark, texts).select("doc_id", simhash("text"))
    )
    assert [code % 2**64 for _, code in actual] == list(map(plain_simhash, texts))


@pytest.mark.parametrize(
    "distance, probe_cost", [(4, 100), (4, 0.001), (0, 100), (6, 1)]
)
def test_spanning_edges_preserve_connected_components(
    spark, monkeypatch, distance, probe_cost
):
    monkeypatch.setattr(hamming, "PROBE_COST", probe_cost)
    monkeypatch.setattr(hamming, "TILE_SIZE", 50)
    monkeypatch.setattr(hamming, "CANDIDATES_PER_STEP", 500)
    codes = make_clustered_codes()
    codes_df = table(spark, list(zip(codes.tolist())), "code long").coalesce(2)
    src, dst = np.searchsorted(
        codes, hamming.find_spanning_edges(codes_df, distance).toPandas().to_numpy().T
    )
    actual = np.eye(len(codes), dtype=bool)
    expected = hamming_adjacency(codes, distance)
    actual[src, dst] = actual[dst, src] = True
    assert len(src) < 20 * len(codes)
    assert reference_connected_components(actual) == reference_connected_components(
        expected
    )


def test_thresholds_minimize_cost_and_adapt_to_skew(spark, monkeypatch):
    monkeypatch.setattr(hamming, "PROBE_COST", 1)
    codes = make_clustered_codes()
    layout = hamming.fit_pigeonhole_layout(
        table(spark, list(zip(codes.tolist())), "code long"), 4
    )
    parts = range(len(layout.parts))
    thresholds = layout.thresholds(codes)
    costs = [layout.costs(codes, part) for part in parts]
    splits = [
        split for split in product(range(6), repeat=len(parts)) if sum(split) == 5
    ]
    min_costs = np.min(
        [sum(costs[n][split[n]] for n in parts) for split in splits], axis=0
    )
    actual_costs = sum(
        costs[n][thresholds[n] + 1, np.arange(len(codes))] for n in parts
    )
    np.testing.assert_allclose(actual_costs, min_costs)
    assert (thresholds.sum(axis=0) == 5 - len(parts)).all()
    assert thresholds.min() == -1 and thresholds.max() > 0


def test_correlated_bits_are_grouped_together():
    bits = np.arange(64)
    parts = hamming.group_bits((bits[:, None] % 4 == bits % 4).astype(float), 4)
    assert sorted(map(sorted, parts)) == [
        list(range(first, 64, 4)) for first in range(4)
    ]


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark, as_if_large):
    rng = random.Random(0)
    first, second, third = (generate_text(rng, 2000) for _ in range(3))
    rows = [(n, first) for n in range(10, 60)] + [
        (5, f"{first} more"),
        (None, first.upper()),
    ]
    rows += [
        (5, second),
        (5, second),
        (None, third),
        (None, third),
        (8, None),
        (7, ""),
        (9, " "),
    ]
    docs = with_clashing_columns(
        table(spark, rows, "doc_id long, text string").coalesce(2)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(None, third), *sorted([(5, f"{first} more"), (5, second)]), (7, "")]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "key") == [
        (*row, "own key") for row in expected
    ]


def test_near_duplicate_components_match_reference_on_sample_tables(
    spark, sample_tables
):
    docs = sorted(read_rows(sample_tables), key=lambda doc: doc["doc_id"])
    codes = np.array([plain_simhash(doc["text"]) for doc in docs], np.uint64)
    expected = [
        (doc["doc_id"], f"{code:016x}", docs[root]["doc_id"])
        for doc, code, root in zip(
            docs, codes, reference_connected_components(hamming_adjacency(codes, 4))
        )
    ]
    assert (
        collect_sorted_rows(queries.near_duplicate_components(spark, sample_tables))
        == expected
    )
