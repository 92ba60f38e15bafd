"""Byte-pair encoding that reuses the token ids of chunks shared between documents.

Texts are split by content-defined chunking with a rolling hash, so identical passages produce
identical chunks regardless of position. Chunks are counted by digest across the corpus; each shared
chunk is encoded once and its ids are joined back to the documents that contain it. A chunk boundary
may fall inside a word, so the surrounding text is re-encoded in a growing window until both ends
match the chunk encodings. The resulting ids are identical to those from the `tokenizers` library.
"""

import zlib
from collections.abc import Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, count, struct
from tokenizers import Encoding, Tokenizer
from xxhash import xxh3_128_digest

from shelfwright.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, ranges
from shelfwright.llm.frames import row_key, unique_column_name, with_struct_fields
from shelfwright.llm.sparse_join import might_contain_key, sparse_lookup
from shelfwright.llm.texts import Columns, Texts, map_texts, share, make_text_udf
from shelfwright.llm.word_cache import WordCache, WordIds
from shelfwright.operators.joins import lookup
from shelfwright.scratch import materialize

# Chunks average 2**CHUNK_BITS bytes. Only a text's last chunk can be under MIN_CHUNK_BYTES.
CHUNK_BITS = 10
MIN_CHUNK_BYTES = 64
WINDOW_BYTES = 8
WORDS_PER_CALL = 128
SLICE_BYTES = 2**19

ID = np.dtype("<u4")
OUTPUTS = {"ids": "array<int>", "packed_ids": "binary", "decoded": "string"}

# A chunk's packed token ids and its per-word token counts.
Encoded = tuple[bytes, bytes]

_SEPARABILITY_PROBE = "It's 12  o'clock,\n\n naïve \t WORDS (日本語) - end. "


def chunk_texts(texts: Texts, bits: int = CHUNK_BITS) -> Texts:
    """Split at character boundaries where the hash of the last eight bytes has `bits` leading zeros.

    Each text is chunked independently of the other texts in the batch.
    """
    n_windows = max(len(texts.data) - WINDOW_BYTES, 0)
    windows = np.ndarray(n_windows, "<u8", texts.data, strides=(1,))
    cuts = np.flatnonzero(windows * GOLDEN_RATIO_64 < 1 << 64 - bits) + WINDOW_BYTES
    cuts = cuts[cuts - texts.offsets[_text_indices(texts, cuts)] >= WINDOW_BYTES]
    cuts = np.union1d(cuts[texts.codes[cuts] & 0xC0 != 0x80], texts.offsets)
    return Texts(
        texts.data,
        np.union1d(cuts[1:][np.diff(cuts) >= MIN_CHUNK_BYTES], texts.offsets),
    )


def find_word_boundaries(texts: Texts) -> np.ndarray:
    """Return the byte offsets inside the texts that no token can span.

    Boundaries fall before a space or newline that precedes a word, and between a letter and a comma
    or period. A byte that could start whitespace or a special token does not count as a word start.
    """
    codes = texts.codes
    is_word_start = np.arange(256) > 0x20
    is_word_start[[ord("<"), 0xC2, 0xE1, 0xE2, 0xE3]] = False
    is_letter = np.array([bytes([code]).isalpha() for code in range(256)])
    is_delimiter = bytes(code in b" \n,." for code in range(256))
    delimiter_mask = np.append(
        np.frombuffer(texts.data.translate(is_delimiter), bool), False
    )
    delimiter_mask[texts.offsets] = delimiter_mask[texts.offsets - 1] = False
    candidates = np.flatnonzero(delimiter_mask)
    is_whitespace = codes[candidates] <= 0x20
    return candidates[
        np.where(
            is_whitespace,
            is_word_start[codes[candidates + 1]],
            is_letter[codes[candidates - 1]],
        )
    ]


class ChunkEncoder:
    """A tokenizer built from its JSON `definition`, with a cache of encoded words."""

    def __init__(self, definition: str, chunk_bits: int = CHUNK_BITS):
        self.definition = definition
        self.chunk_bits = chunk_bits

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(
        self, texts: Texts, shared: Mapping[bytes, Encoded] | None = None
    ) -> Texts:
        """Return each text's packed ids, reusing the chunk encodings in `shared` by digest."""
        chunks = chunk_texts(texts, self.chunk_bits)
        cache = dict(shared or {})
        digests = list(map(xxh3_128_digest, chunks))
        uncached = {
            digest: chunk
            for digest, chunk in zip(digests, chunks)
            if digest not in cache
        }
        cache.update(zip(uncached, self.encode_chunks(Texts.joined(uncached.values()))))
        encoded = [cache[digest] for digest in digests]
        packed = b"".join(ids for ids, _ in encoded)
        token_counts = np.frombuffer(b"".join(counts for _, counts in encoded), ID)

        inner_bounds = find_word_boundaries(chunks)
        fragment_bounds, word_bounds = (
            _merge_boundaries(inner_bounds, batch.offsets) for batch in (chunks, texts)
        )
        packed_offsets = (
            ID.itemsize
            * lengths_to_offsets(token_counts)[
                np.searchsorted(fragment_bounds, word_bounds)
            ]
        )
        chunk_bounds = np.setdiff1d(chunks.offsets, texts.offsets)
        split_words = np.unique(np.searchsorted(word_bounds, chunk_bounds) - 1)
        text_word_offsets = np.searchsorted(word_bounds, texts.offsets)
        split_words_by_text = np.split(
            split_words, np.searchsorted(split_words, text_word_offsets[1:-1])
        )
        repaired = [
            self._repair(
                texts.data,
                word_bounds[a : b + 1],
                packed,
                packed_offsets[a : b + 1],
                word_indices - a,
            )
            for a, b, word_indices in zip(
                text_word_offsets, text_word_offsets[1:], split_words_by_text
            )
        ]
        return Texts.joined(repaired)

    def encode_chunks(self, chunks: Texts) -> list[Encoded]:
        """Encode each chunk as a standalone text."""
        word_bounds = _merge_boundaries(find_word_boundaries(chunks), chunks.offsets)
        words = Texts(chunks.data, word_bounds).to_arrow().dictionary_encode()
        flat_ids, counts = self._words.ids_of(
            Texts.of(words.dictionary), self._encode_words
        )
        dictionary_ids = Texts(
            flat_ids.astype(ID).tobytes(), lengths_to_offsets(counts) * ID.itemsize
        )
        ids = Texts.of(dictionary_ids.to_arrow().take(words.indices))
        token_counts = (np.diff(ids.offsets) // ID.itemsize).astype(ID).tobytes()
        chunk_starts = np.searchsorted(word_bounds, chunks.offsets)
        return list(
            zip(
                Texts(ids.data, ids.offsets[chunk_starts]),
                Texts(token_counts, chunk_starts * ID.itemsize),
            )
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, keeping special tokens and skipping unknown ids."""
        values = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (values >= 0) & (values < len(self._tokens))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if not in_vocab.all():
            values, offsets = values[in_vocab], lengths_to_offsets(in_vocab)[offsets]
        if self.tokenizer.decoder is None:
            # Without a decoder, `tokenizers` joins the raw token strings with spaces.
            tokens = pa.LargeListArray.from_arrays(offsets, self._tokens.take(values))
            return pc.binary_join(tokens, " ")
        sequences = (
            values[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        )
        return pa.array(
            [self.tokenizer.decode(seq, False) for seq in sequences], pa.string()
        )

    def encode_directly(self, text: bytes) -> bytes:
        encoding = self.tokenizer.encode(text.decode(), add_special_tokens=False)
        return np.array(encoding.ids, ID).tobytes()

    def _repair(
        self,
        data: bytes,
        word_bounds: np.ndarray,
        packed: bytes,
        packed_offsets: np.ndarray,
        split_words: np.ndarray,
    ) -> bytes:
        """Return one text's packed ids, re-encoding the words split by chunk boundaries.

        `word_bounds` and `packed_offsets` give each word's start in `data` and `packed`. Each of the
        `split_words` is re-encoded with its neighbours, doubling the window radius until the
        outermost words match their chunk encodings.
        """
        parts = []
        cursor = 0
        n_words = len(word_bounds) - 1

        def slice_ids(start: int, end: int) -> bytes:
            return packed[packed_offsets[start] : packed_offsets[end]]

        for word_idx in split_words.tolist():
            radius = 1
            while word_idx >= cursor:
                start, end = max(word_idx - radius, cursor), min(
                    word_idx + 1 + radius, n_words
                )
                reencoded = self.encode_directly(
                    data[word_bounds[start] : word_bounds[end]]
                )
                left_matches = start == cursor or reencoded.startswith(
                    slice_ids(start, start + 1)
                )
                if left_matches and (
                    end == n_words or reencoded.endswith(slice_ids(end - 1, end))
                ):
                    parts += slice_ids(cursor, start), reencoded
                    cursor = end
                radius *= 2
        return b"".join([*parts, slice_ids(cursor, n_words)])

    def _encode_words(self, words: pa.Array) -> WordIds:
        words = words.view(pa.large_string())
        is_alpha = pc.utf8_is_alpha(pc.utf8_slice_codeunits(words, 1))
        is_plain = np.asarray(pc.and_(pc.starts_with(words, " "), is_alpha))
        order = np.argsort(is_plain)
        word_strings = words.to_numpy(zero_copy_only=False)
        ids, (starts, counts) = [], np.zeros((2, len(words)), np.int64)
        for batch_start in range(0, len(words), WORDS_PER_CALL):
            batch = order[batch_start : batch_start + WORDS_PER_CALL]
            encoding = self._encode_each(
                word_strings[batch].tolist(), is_plain[batch].all()
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            starts[batch], counts[batch] = len(ids) + offsets[:-1], np.diff(offsets)
            ids += encoding.ids
        return np.array(ids, ID)[ranges(starts, counts)], counts

    def _encode_each(self, words: list[str], all_plain: bool) -> Encoding:
        """Return an encoding whose `word_ids` are indices into `words`.

        Plain words (a space followed by letters) encode a third faster when concatenated. That
        result is used only if the tokenizer splits it back into the same number of words.
        """
        if all_plain:
            encoding = self.tokenizer.encode("".join(words), add_special_tokens=False)
            if (
                len(encoding)
                and encoding.token_to_word(len(encoding) - 1) == len(words) - 1
            ):
                return encoding
        return self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )

    @cached_property
    def _words(self) -> WordCache:
        return WordCache(max(self.tokenizer.get_vocab().values()))

    @cached_property
    def _tokens(self) -> pa.Array:
        ids = range(self.tokenizer.get_vocab_size())
        return pa.array(
            [self.tokenizer.id_to_token(token_id) for token_id in ids], pa.string()
        )


def load_encoder(path: str, chunk_bits: int = CHUNK_BITS) -> ChunkEncoder:
    """Load an encoder from a `tokenizers` JSON file, which only needs to exist on the driver.

    The tokenizer must encode a word independently of the text before its leading space, as
    byte-level BPE and BPE with end-of-word markers do. Raises `ValueError` if a probe string shows
    that it does not.
    """
    definition = Path(path).read_text(encoding="utf-8")
    probe_encoder = ChunkEncoder(definition)
    probe = _SEPARABILITY_PROBE.encode()
    if probe_encoder.encode(
        Texts.joined([probe])
    ).data != probe_encoder.encode_directly(probe):
        raise ValueError(f"the tokenizer in {path} does not encode words independently")
    return ChunkEncoder(definition, chunk_bits)


def encode(
    docs: DataFrame,
    encoder: ChunkEncoder,
    outputs: Sequence[str] = ("ids",),
    min_uses: int = 2,
) -> DataFrame:
    """Tokenize (`doc_id`, `text`) rows, adding `n_tokens` and the requested `outputs`.

    Supported outputs are `ids`, `packed_ids` (little-endian unsigned 32-bit integers) and `decoded`
    (the ids decoded back to text). No special tokens are added and there is no truncation or
    padding, but a literal special token in the text is encoded as that token. Null or empty text
    yields no ids, and `doc_id` may be null or duplicated.

    Chunks that occur at least `min_uses` times are encoded once for the whole corpus. Only
    documents containing such a chunk are shuffled, so a higher `min_uses` means less shuffling and
    more encoding, with the same ids. `docs` is scanned several times and should be materialized.
    """
    encoder_bc = share(
        docs.sparkSession, ChunkEncoder(encoder.definition, encoder.chunk_bits)
    )
    keyed = docs.select(row_key().alias("key"), "text")
    shared, chunk_refs = find_shared_chunks(keyed, encoder.chunk_bits, min_uses)
    chunks_agg = collect_list(struct("digest", "ids", "sizes"))
    chunks_col = unique_column_name(docs, "reused")
    encoded_refs = lookup(
        chunk_refs, encode_shared_chunks(keyed, shared, encoder_bc), "digest", "inner"
    )
    joined = sparse_lookup(
        docs,
        row_key(),
        encoded_refs.groupBy("key").agg(chunks_agg.alias(chunks_col)),
        chunk_refs,
    )

    def encode_batch(texts: Texts, chunks: pa.ListArray) -> Columns:
        digests, *compressed = (
            field.to_pylist() for field in chunks.flatten().flatten()
        )
        encoded = zip(*(map(zlib.decompress, field) for field in compressed))
        packed = encoder_bc.value.encode(texts, dict(zip(digests, encoded)))
        offsets = (packed.offsets // ID.itemsize).astype(np.int32)
        ids = pa.ListArray.from_arrays(offsets, np.frombuffer(packed.data, "<i4"))
        columns = {
            "n_tokens": np.diff(offsets),
            "ids": ids,
            "packed_ids": packed.to_arrow(),
        }
        return columns | (
            {"decoded": encoder_bc.value.decode(ids)} if "decoded" in outputs else {}
        )

    schema = ", ".join(
        ["n_tokens long", *(f"{name} {OUTPUTS[name]}" for name in outputs)]
    )
    tokens = make_text_udf(encode_batch, schema, SLICE_BYTES)(
        "text", beside=[chunks_col]
    )
    return with_struct_fields(joined, tokens).drop(chunks_col)


def find_shared_chunks(
    keyed: DataFrame, chunk_bits: int = CHUNK_BITS, min_uses: int = 2
) -> tuple[DataFrame, DataFrame]:
    """Find the chunks that occur at least `min_uses` times in the (`key`, `text`) rows.

    Returns two (`digest`, `key`) DataFrames: one representative source row per chunk, and every
    row that contains the chunk.
    """

    def hash_chunks(texts: Texts, batch: pa.RecordBatch) -> Columns:
        chunks = chunk_texts(texts, chunk_bits)
        keys = batch["key"].take(_text_indices(texts, chunks.offsets[:-1]))
        return {"digest": list(map(xxh3_128_digest, chunks)), "key": keys}

    occurrences = materialize(
        map_texts(keyed, hash_chunks, "digest binary, key long"), "chunks"
    )
    counts = occurrences.groupBy("digest").agg(
        F.min("key").alias("key"), count("*").alias("n")
    )
    shared = materialize(counts.filter(col("n") >= min_uses).drop("n"), "shared-chunks")
    chunk_refs = lookup(
        occurrences, shared.select("digest"), "digest", "semi"
    ).distinct()
    return shared, materialize(chunk_refs, "chunk-uses")


def encode_shared_chunks(
    keyed: DataFrame, shared: DataFrame, encoder: Broadcast
) -> DataFrame:
    """Encode each `shared` chunk from its representative row, returning (`digest`, `ids`, `sizes`)."""

    def encode_requested_chunks(texts: Texts, batch: pa.RecordBatch) -> Columns:
        digests = set(batch["wanted"].flatten().to_pylist())
        all_chunks = chunk_texts(texts, encoder.value.chunk_bits)
        chunks = {
            digest: chunk
            for chunk in all_chunks
            if (digest := xxh3_128_digest(chunk)) in digests
        }
        encoded = encoder.value.encode_chunks(Texts.joined(chunks.values()))
        ids, token_counts = (
            [zlib.compress(pair[i], level=1) for pair in encoded] for i in (0, 1)
        )
        return {"digest": list(chunks), "ids": ids, "sizes": token_counts}

    digests_by_key = shared.groupBy("key").agg(collect_list("digest").alias("wanted"))
    source_docs = (
        keyed.filter(might_contain_key(shared))
        .dropDuplicates(["key"])
        .join(digests_by_key, "key")
    )
    return map_texts(
        source_docs, encode_requested_chunks, "digest binary, ids binary, sizes binary"
    )


def decode(df: DataFrame, encoder: ChunkEncoder) -> DataFrame:
    """Decode the `ids` array into a `decoded` column. A null array yields an empty string.

    Special tokens are kept. Null and unknown ids are skipped.
    """
    encoder_bc = share(df.sparkSession, ChunkEncoder(encoder.definition))

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return encoder_bc.value.decode(ids)

    return df.withColumn("decoded", decode_ids("ids"))


def _text_indices(texts: Texts, byte_offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(texts.offsets, byte_offsets, "right") - 1


def _merge_boundaries(inner_bounds: np.ndarray, outer_bounds: np.ndarray) -> np.ndarray:
    """Merge two sorted, disjoint arrays of offsets."""
    outer_bounds = np.unique(outer_bounds)
    return np.insert(
        inner_bounds, np.searchsorted(inner_bounds, outer_bounds), outer_bounds
    )
