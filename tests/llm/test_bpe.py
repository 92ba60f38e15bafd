import json
import random
import zlib
from collections import Counter
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import udf
from tokenizers import Tokenizer
from xxhash import xxh3_128_digest

from shelfwright.llm import bpe, queries
from shelfwright.llm.frames import tokenizer_file
from shelfwright.llm.texts import Texts, share
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    sha256,
    with_clashing_columns,
)
from tests.samples import table
from tests.support import collect_sorted_rows

TOKENIZER_FILES = [queries.BPE_FILE, "byte_bpe_50k.json"]


def as_texts(*texts: str | None) -> Texts:
    return Texts.of(pa.array([text or "" for text in texts]))


def reference_round_trip(
    tokenizer: Tokenizer, text: str | None
) -> tuple[list[int], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encoding_is_exact_across_arbitrary_chunk_boundaries(monkeypatch, name):
    monkeypatch.setattr(bpe, "MIN_CHUNK_BYTES", 1)
    rng = random.Random(0)
    parts = (
        "the ing tion A Σ İ e \u0301 \u1100 \u1161 's 'll ' 12 . !? 日本 😀 \x00".split(
            " "
        )
    )
    parts += ["<|endoftext|>", "<|"]
    parts += [" "] * 6 + ["\n", "\t", "\r\n", "\u00a0", "\u2003", "\x1f", "\x85"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(600)),
    ]
    encoder = bpe.load_encoder(tokenizer_file(name), chunk_bits=3)
    assert len(bpe.chunk_texts(as_texts(*texts), 3)) > 5 * len(texts)
    actual = [
        np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(as_texts(*texts))
    ]
    assert actual == [
        reference_round_trip(encoder.tokenizer, text)[0] for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_unicode_words_match_direct_encoding_with_cold_and_warm_cache(name):
    letters = [
        chr(code_point) for code_point in range(0x20000) if chr(code_point).isalpha()
    ]
    texts = [f" {a}{b}" for a, b in zip(letters, letters[1:])]
    encoder = bpe.load_encoder(tokenizer_file(name))
    expected = [encoder.encode_directly(text.encode()) for text in texts]
    for _ in ("new", "remembered"):
        assert list(encoder.encode(as_texts(*texts))) == expected


def test_chunking_is_independent_of_adjacent_texts(monkeypatch):
    monkeypatch.setattr(bpe, "MIN_CHUNK_BYTES", 4)
    texts = [
        *(generate_text(random.Random(n), n) for n in range(100)),
        *EDGE_CASE_TEXTS,
    ]
    per_text_chunks = [
        chunk for text in texts for chunk in bpe.chunk_texts(as_texts(text), 3)
    ]
    assert list(bpe.chunk_texts(as_texts(*texts), 3)) == per_text_chunks


def test_shifted_passage_reuses_encoded_chunks():
    passage = generate_text(random.Random(0), 5000)
    encoder = bpe.load_encoder(tokenizer_file(queries.BPE_FILE), chunk_bits=8)
    chunks = bpe.chunk_texts(as_texts(passage), 8)
    ids_by_digest = dict(
        zip(map(xxh3_128_digest, chunks), encoder.encode_chunks(chunks))
    )
    with mock.patch.object(
        encoder, "encode_chunks", wraps=encoder.encode_chunks
    ) as encode_spy:
        encoder.encode(as_texts(f"Something new. {passage} The end."), ids_by_digest)
    assert len(encode_spy.call_args.args[0].data) < len(passage) / 10


def test_shared_chunks_are_encoded_once_regardless_of_frequency(spark, as_if_large):
    rng = random.Random(0)
    duplicated_texts = [generate_text(rng, 300) for _ in range(20)] * 2
    texts = [
        *(f"{generate_text(rng, 200)} {text}" for text in duplicated_texts),
        *[generate_text(rng, 99)] * 30,
        None,
    ]
    chunk_counts = Counter(map(xxh3_128_digest, bpe.chunk_texts(as_texts(*texts), 8)))
    keyed_docs = documents(spark, texts).toDF("key", "text").repartition(4, "key")
    encoder = share(
        spark, bpe.load_encoder(tokenizer_file(queries.BPE_FILE), chunk_bits=8)
    )
    shared_chunks, _ = bpe.find_shared_chunks(keyed_docs, 8)
    encoded = collect_sorted_rows(
        bpe.encode_shared_chunks(keyed_docs, shared_chunks, encoder), "digest"
    )
    assert len(encoded) > 40
    assert sorted(bytes(digest) for (digest,) in encoded) == sorted(
        d for d in chunk_counts if chunk_counts[d] > 1
    )


def test_encodes_all_rows_with_skewed_chunks_duplicates_and_null_ids(
    spark, as_if_large
):
    repeated_text = generate_text(random.Random(0), 800)
    unique_text = generate_text(random.Random(1), 800)
    rows = [(None, repeated_text)] * 20 + [
        (1, repeated_text),
        (1, unique_text),
        (2, None),
        (None, None),
    ]
    encoder = bpe.load_encoder(tokenizer_file(queries.BPE_FILE))
    actual = bpe.encode(
        table(spark, rows, "doc_id long, text string"), encoder
    ).collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert all(
        row.ids == reference_round_trip(encoder.tokenizer, row.text)[0]
        for row in actual
    )


def test_shared_chunk_token_ids_come_from_join(spark, monkeypatch):
    encode_shared_chunks = bpe.encode_shared_chunks

    # Deliberately corrupt the shared chunks' token IDs so they can be traced in the output.
    @udf("binary")
    def zero_out_ids(ids):
        return zlib.compress(bytes(len(zlib.decompress(ids))))

    def encode_with_zeroed_ids(*args):
        return encode_shared_chunks(*args).withColumn("ids", zero_out_ids("ids"))

    monkeypatch.setattr(bpe, "encode_shared_chunks", encode_with_zeroed_ids)
    encoder = bpe.load_encoder(tokenizer_file(queries.BPE_FILE))
    docs = documents(spark, ["three times"] * 3 + ["only twice"] * 2)
    actual = collect_sorted_rows(bpe.encode(docs, encoder, min_uses=3), "doc_id", "ids")
    unshared_ids = reference_round_trip(encoder.tokenizer, "only twice")[0]
    assert [ids for _, ids in actual] == [[0, 0]] * 3 + [unshared_ids] * 2


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_round_trip_matches_tokenizers_library(spark, name):
    rng = random.Random(0)
    shared_passage = generate_text(rng, 1000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{generate_text(rng, n)} {shared_passage}" for n in range(9)),
        generate_text(rng, 50_000),
    ]
    docs = with_clashing_columns(documents(spark, texts))
    encoder = bpe.load_encoder(tokenizer_file(name))
    actual = collect_sorted_rows(
        bpe.decode(bpe.encode(docs, encoder), encoder), "doc_id", "ids", "decoded"
    )
    assert [row[1:] for row in actual] == [
        reference_round_trip(encoder.tokenizer, text) for text in texts
    ]


def test_decode_skips_null_and_unknown_ids(spark):
    df = table(spark, [(None,), ([0, None, -1, 10**6, 1],)], "ids array<int>")
    decoded = bpe.decode(df, bpe.load_encoder(tokenizer_file(queries.BPE_FILE)))
    assert collect_sorted_rows(decoded, "decoded") == [("",), ('! "',)]


def test_rejects_tokenizer_with_prepend_normalizer(tmp_path):
    config = json.loads(Path(tokenizer_file(TOKENIZER_FILES[1])).read_text())
    config["normalizer"] = {"type": "Prepend", "prepend": "_"}
    (tmp_path / "marking.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="independently"):
        bpe.load_encoder(str(tmp_path / "marking.json"))


def test_token_digests_match_reference_on_sample_tables(spark, sample_tables):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.BPE_FILE))

    def build_expected_row(doc: dict) -> tuple:
        ids, decoded = reference_round_trip(tokenizer, doc["text"])
        return (
            doc["doc_id"],
            len(ids),
            sha256(np.array(ids, "<u4").tobytes()),
            sha256(decoded),
        )

    actual = collect_sorted_rows(queries.token_digests(spark, sample_tables))
    assert actual == sorted(map(build_expected_row, read_rows(sample_tables)))
