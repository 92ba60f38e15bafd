"""Near-duplicate detection using SimHash fingerprints of word shingles (Charikar, STOC 2002)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType
from xxhash import xxh64_intdigest

from shelfwright.llm.arrays import list_sums, lengths_to_offsets, ranges
from shelfwright.llm.frames import row_key, unique_column_name
from shelfwright.llm.hamming import N_BITS, find_spanning_edges
from shelfwright.llm.texts import HASH_SEED, Columns, Texts, make_text_udf
from shelfwright.operators.components import connected_components
from shelfwright.operators.joins import lookup
from shelfwright.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash by a strict per-bit majority vote over the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, lowercased (A-Z only) and joined with a single space. Every
    occurrence of a shingle counts. Text with fewer than `shingle_words` words forms one shingle;
    null or blank text returns zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: Texts) -> Columns:
        hashes, offsets = _shingle_hashes(texts, shingle_words)
        planes = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)
        votes = [
            list_sums(planes[i // 8] >> i % 8 & 1, offsets, np.int32)
            for i in range(N_BITS)
        ]
        bits = np.column_stack(votes) > np.diff(offsets)[:, None] // 2
        return {"code": np.packbits(bits, bitorder="little").view("<i8")}

    return make_text_udf(compute_fingerprints, "code long")(text)["code"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (`doc_id`, `fingerprint`, `component_id`) for each row of `docs`.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the
    minimum id in the connected component. Texts without words share fingerprint zero and form one
    group. Rows with null or duplicate ids are linked as usual; `component_id` is null if all ids
    in the group are null.
    """
    fingerprints, roots = _find_components(docs, shingle_words, max_distance)
    min_ids = roots.groupBy("root").agg(F.min("first")["doc_id"].alias("component_id"))
    labels = lookup(roots.select("code", "root"), min_ids, "root").select(
        "code", "component_id"
    )
    grouped = lookup(fingerprints.select("doc_id", "code"), labels, "code")
    return grouped.select("doc_id", col("code").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest `doc_id`, unchanged, from each of the `near_duplicate_groups`.

    Null ids sort last. Ties are broken by a hash of the row's values.
    """
    _, roots = _find_components(docs, shingle_words, max_distance)
    key_col, id_col, rank_col = (
        unique_column_name(docs, name) for name in ("key", "number", "place")
    )
    non_null_id = coalesce("doc_id", lit(0))
    canonical_keys = (
        roots.groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    )
    canonical_keys = canonical_keys.select(
        col("key").alias(key_col), non_null_id.alias(id_col)
    )
    keyed = docs.withColumns({key_col: row_key(), id_col: non_null_id})
    candidates = keyed.join(canonical_keys, [key_col, id_col], "semi")

    atomic_cols = (
        f.name.replace("`", "``")
        for f in docs.schema
        if isinstance(f.dataType, AtomicType)
    )
    window = Window.partitionBy(key_col, id_col).orderBy(
        xxhash64(*(f"`{name}`" for name in atomic_cols))
    )
    deduplicated = candidates.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) == 1
    )
    return deduplicated.drop(key_col, id_col, rank_col)


def _find_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint (`code`), and each code's `first` row and component `root`.

    Identical fingerprints are deduplicated by partial aggregation before the similarity search.
    """
    code = simhash("text", shingle_words).alias("code")
    fingerprints = materialize(
        docs.select("doc_id", row_key().alias("key"), code), "simhashes"
    )
    first_row = F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", "key"))
    codes = materialize(
        fingerprints.groupBy("code").agg(first_row.alias("first")), "codes"
    )
    roots = connected_components(find_spanning_edges(codes, max_distance))
    joined = codes.join(roots.withColumnRenamed("node", "code"), "code", "left")
    return fingerprints, materialize(
        joined.withColumn("root", coalesce("root", "code")), "components"
    )


def _shingle_hashes(texts: Texts, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and each text's offset into it."""
    words = texts.ascii_lower().words()
    word_list = pa.LargeListArray.from_arrays([0, len(words)], words.to_arrow())
    joined = pc.binary_join(word_list, pa.scalar(b" ", pa.large_binary()))[0].as_py()
    offsets = lengths_to_offsets(words.ends - words.starts + 1)

    lengths = np.minimum(words.counts, shingle_words)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    starts = ranges(words.offsets[:-1], counts)
    spans = zip(
        offsets[starts].tolist(),
        (offsets[starts + lengths.repeat(counts)] - 1).tolist(),
    )
    hashes = [xxh64_intdigest(joined[start:end], HASH_SEED) for start, end in spans]
    return np.array(hashes, "<u8"), lengths_to_offsets(counts)
