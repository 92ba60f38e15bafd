import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from shelfwright.llm.texts import Texts
from shelfwright.llm.word_cache import MAX_IDS, MAX_WORD_BYTES, WordCache, WordIds


def code_points(words: pa.Array) -> WordIds:
    """Encode each non-space character as its code point, as a stub tokenizer."""
    ids_per_word = [
        [ord(c) for c in word.decode() if c != " "] for word in words.to_pylist()
    ]
    return np.array(sum(ids_per_word, []), np.uint32), np.array(
        [len(ids) for ids in ids_per_word], np.int64
    )


def as_words(words: list[str]) -> Texts:
    return Texts.joined([word.encode() for word in words])


@pytest.mark.parametrize("n_slots", [1, 7, 4096])
def test_token_ids_are_independent_of_cache_size(n_slots):
    rng = random.Random(0)
    cache = WordCache(0x10FFFF, n_slots)
    vocab = [
        "",
        " ",
        "a",
        "a\x00",
        "a\x00\x00",
        "\x00",
        "b" * MAX_IDS,
        "b" * (MAX_IDS + 1),
    ]
    vocab += [
        " " * n + suffix
        for n in range(MAX_WORD_BYTES - 2, MAX_WORD_BYTES + 2)
        for suffix in "xy"
    ]
    vocab += ["".join(rng.choices("aé😀 ", k=rng.randrange(20))) for _ in range(60)]
    for size in range(100):
        words = as_words(rng.choices(vocab, k=size))
        actual, expected = cache.ids_of(words, code_points), code_points(
            words.to_arrow()
        )
        assert [part.tolist() for part in actual] == [
            part.tolist() for part in expected
        ]


def test_only_new_and_oversized_words_miss_the_cache():
    cache = WordCache(255)
    encode = mock.Mock(wraps=code_points)
    long_word = "x" * 100
    cache.ids_of(as_words(["one", "two", long_word]), encode)
    cache.ids_of(as_words(["two", "three", long_word, "one"]), encode)
    assert encode.call_args.args[0].to_pylist() == [b"three", long_word.encode()]
