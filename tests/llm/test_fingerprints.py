import random
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit, xxhash64

from shelfwright.llm.fingerprints import (
    DEFAULT_WIDTH,
    compare_fingerprints,
    compare_versions,
    fingerprint,
)
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.samples import table

PAIR_SCHEMA = "old string, new string"


def count_paragraphs(text: str | None) -> Counter:
    return Counter(filter(None, map(bytes.strip, (text or "").encode().split(b"\n"))))


def make_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {n}" for n in numbers)


def test_compare_versions_recovers_diffs_of_any_size(spark):
    rng = random.Random(0)
    texts = [
        make_paragraphs(rng.choices(range(30), k=rng.randrange(40))) for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        make_paragraphs(range(30_000)),
        make_paragraphs(range(10_000, 40_000)),
        "a\r\n\n b",
        "b\na",
    ]
    pairs = table(spark, [*zip(texts, texts[1:]), *zip(texts, texts)], PAIR_SCHEMA)
    rows = pairs.withColumn("found", compare_versions("old", "new")).collect()
    for old, new, diff in rows:
        old_counts = count_paragraphs(old)
        new_counts = count_paragraphs(new)
        union_size = (old_counts | new_counts).total()
        assert len(diff.removed) == (old_counts - new_counts).total()
        assert len(diff.added) == (new_counts - old_counts).total()
        assert diff.likeness == (
            (old_counts & new_counts).total() / union_size if union_size else 1
        )
        assert (diff.old_fingerprint == diff.new_fingerprint) == (
            old_counts == new_counts
        )
    assert len({len(row.found.old_fingerprint) for row in rows}) == 1
    assert (
        min(row.found.width for row in rows)
        == DEFAULT_WIDTH
        < max(row.found.width for row in rows)
    )


def test_compare_fingerprints_identifies_changed_paragraphs(spark):
    large_text = make_paragraphs(range(5000))
    versions = [(f"{large_text}\ngone", f"fresh\n{large_text}"), (large_text, "x")]
    fingerprints = table(spark, versions, PAIR_SCHEMA).select(
        fingerprint("old"), fingerprint("new")
    )
    fingerprints = fingerprints.toDF("old", "new").union(
        table(spark, [(None, None)], PAIR_SCHEMA)
    )
    diff_col = compare_fingerprints("old", "new")
    small_diff, oversized_diff, empty_diff = (
        row[0] for row in fingerprints.select(diff_col).collect()
    )
    digests = (
        spark.range(1).select(xxhash64(lit("gone")), xxhash64(lit("fresh"))).first()
    )
    assert small_diff == ([digests[0]], [digests[1]], 5000 / 5002)
    assert oversized_diff.likeness is None and empty_diff == ([], [], 1.0)
    assert fingerprints.limit(0).select(diff_col).collect() == []
    with pytest.raises(PythonException, match="not made with width 4"):
        fingerprints.select(compare_fingerprints("old", "new", 4)).collect()
