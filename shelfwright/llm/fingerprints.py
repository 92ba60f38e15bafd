"""Document fingerprints for paragraph-level diffs, using invertible Bloom lookup tables (IBLTs).

Each paragraph digest is inserted into one cell in each of three subtables. Subtracting two tables
cancels all shared paragraphs, regardless of their number, and digests can then be recovered from
pure cells, which hold exactly one (Eppstein, Goodrich, Uyeda and Varghese, SIGCOMM 2011).

A paragraph is a non-blank line with surrounding whitespace stripped. Its digest is its `xxhash64`.
The seed is incremented on each repetition so that duplicate paragraphs count separately.
"""

import base64

import numpy as np
import xxhash
from pyspark.sql import Column

from shelfwright.llm.arrays import to_list_array, mix64
from shelfwright.llm.texts import HASH_SEED, Columns, Texts, make_text_udf

N_SUBTABLES = 3
# Cells per subtable. Eight almost always decodes a diff of up to about eight paragraphs.
DEFAULT_WIDTH = 8
# Multiplier applied to the table width on each retry.
WIDTH_GROWTH_FACTOR = 4
SLICE_BYTES = 2**22

CELL_DTYPE = np.dtype([("digests", "<u8"), ("checks", "<u4"), ("count", "<i4")])
_DIFF_SCHEMA = "removed array<long>, added array<long>, likeness double"


def fingerprint(text: Column | str, width: int = DEFAULT_WIDTH) -> Column:
    """Return the Base64-encoded IBLT of a text, with `3 * width` cells of 16 bytes each.

    The fingerprint does not depend on paragraph order. Null text has the same fingerprint as the
    empty string.
    """

    def fingerprint_batch(texts: Texts) -> Columns:
        return {
            "fingerprint": _serialize(
                _build_tables(*_hash_paragraphs(texts), len(texts), width)
            )
        }

    return make_text_udf(fingerprint_batch, "fingerprint string", SLICE_BYTES)(text)[
        "fingerprint"
    ]


def compare_fingerprints(
    old: Column | str, new: Column | str, width: int = DEFAULT_WIDTH
) -> Column:
    """Diff two document versions using only their stored fingerprints of the given `width`.

    Returns a struct with the `removed` and `added` digests in ascending order, and `likeness`: the
    Jaccard similarity of the paragraphs, or 1 if neither version has any. If the diff is too large
    to decode, the arrays are incomplete and `likeness` is null. A null fingerprint is treated as a
    version with no paragraphs.
    """

    def compare_batch(old_batch: Texts, new_batch: Texts) -> Columns:
        old_tables = _deserialize(old_batch, width)
        new_tables = _deserialize(new_batch, width)
        *entries, is_decoded = _peel(_subtract(old_tables, new_tables))
        result = _summarize_diff(*entries, n_old=old_tables["count"][:, 0].sum(axis=1))
        return result | {"likeness": np.ma.array(result["likeness"], mask=~is_decoded)}

    return make_text_udf(compare_batch, _DIFF_SCHEMA, SLICE_BYTES)(old, new)


def compare_versions(
    old: Column | str, new: Column | str, width: int = DEFAULT_WIDTH
) -> Column:
    """Fingerprint and diff two texts, retrying with wider tables until decoding succeeds.

    Returns a struct with `old_fingerprint`, `new_fingerprint`, the `compare_fingerprints` fields
    (always complete here) and the `width` needed to decode. Null texts are treated as empty.
    """

    def compare_batch(old_batch: Texts, new_batch: Texts) -> Columns:
        versions = _hash_paragraphs(old_batch), _hash_paragraphs(new_batch)

        def build_pair_tables(
            pair_ids: np.ndarray, table_width: int
        ) -> list[np.ndarray]:
            text_to_table = np.full(len(old_batch), -1)
            text_to_table[pair_ids] = np.arange(len(pair_ids))
            remapped = (
                (text_to_table[text_ids], digests) for text_ids, digests in versions
            )
            return [
                _build_tables(
                    ids[ids >= 0], hashes[ids >= 0], len(pair_ids), table_width
                )
                for ids, hashes in remapped
            ]

        pending, table_width = np.arange(len(old_batch)), width
        old_tables, new_tables = build_pair_tables(pending, table_width)
        result = {
            "old_fingerprint": _serialize(old_tables),
            "new_fingerprint": _serialize(new_tables),
        }
        n_old = old_tables["count"][:, 0].sum(axis=1)
        widths = np.zeros_like(pending)
        recovered = []
        while len(pending):
            table_ids, digests, signs, is_decoded = _peel(
                _subtract(old_tables, new_tables)
            )
            is_complete = is_decoded[table_ids]
            recovered.append(
                (
                    pending[table_ids[is_complete]],
                    digests[is_complete],
                    signs[is_complete],
                )
            )
            widths[pending] = table_width
            pending, table_width = (
                pending[~is_decoded],
                table_width * WIDTH_GROWTH_FACTOR,
            )
            old_tables, new_tables = build_pair_tables(pending, table_width)
        entries = map(np.concatenate, zip(*recovered))
        return result | _summarize_diff(*entries, n_old=n_old) | {"width": widths}

    schema = (
        f"old_fingerprint string, new_fingerprint string, {_DIFF_SCHEMA}, width int"
    )
    return make_text_udf(compare_batch, schema, SLICE_BYTES)(old, new)


def _hash_paragraphs(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and digest of every paragraph."""
    text_ids, digests = [], []
    for text_id, text in enumerate(texts):
        seeds = {}
        for paragraph in filter(None, map(bytes.strip, text.split(b"\n"))):
            seed = seeds[paragraph] = seeds.get(paragraph, HASH_SEED - 1) + 1
            text_ids.append(text_id)
            digests.append(xxhash.xxh64_intdigest(paragraph, seed))
    return np.array(text_ids, np.int64), np.array(digests, np.uint64)


def _build_tables(
    table_ids: np.ndarray, digests: np.ndarray, n_tables: int, width: int
) -> np.ndarray:
    tables = np.zeros((n_tables, N_SUBTABLES, width), CELL_DTYPE)
    _insert(tables, table_ids, digests, np.ones(len(digests), np.int32))
    return tables


def _insert(
    tables: np.ndarray, table_ids: np.ndarray, digests: np.ndarray, signs: np.ndarray
) -> None:
    """Insert digests into their tables, or delete those with sign -1. Sums wrap on overflow."""
    width, cells = tables.shape[2], tables.reshape(-1)
    deltas = {
        "digests": digests * signs.astype(np.uint64),
        "checks": _checksums(digests) * signs.astype(np.uint32),
        "count": signs,
    }
    for subtable in range(N_SUBTABLES):
        flat_indices = (table_ids * N_SUBTABLES + subtable) * width + _cell_indices(
            digests, subtable, width
        )
        for field, delta in deltas.items():
            np.add.at(cells[field], flat_indices, delta)


def _cell_indices(digests: np.ndarray, subtable: int, width: int) -> np.ndarray:
    return (mix64(digests + (subtable + 1)) % width).astype(np.int64)


def _checksums(digests: np.ndarray) -> np.ndarray:
    return mix64(digests).astype(np.uint32)


def _subtract(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    difference = old.copy()
    for field in CELL_DTYPE.names:
        difference[field] -= new[field]
    return difference


def _peel(tables: np.ndarray) -> tuple[np.ndarray, ...]:
    """Decode the tables in place by repeatedly removing digests from pure cells.

    Returns the recovered table indices, digests and signs, and whether each table fully decoded.
    """
    width, recovered = tables.shape[2], []
    # Each peeled digest permanently empties a cell, so only a corrupt fingerprint is cut short.
    for _ in range(N_SUBTABLES * width):
        for subtable in range(N_SUBTABLES):
            table_ids, cell_indices = np.nonzero(
                np.abs(tables["count"][:, subtable]) == 1
            )
            cells = tables[table_ids, subtable, cell_indices]
            signs = cells["count"]
            digests = cells["digests"] * signs.astype(np.uint64)
            is_pure = cells["checks"] == _checksums(digests) * signs.astype(np.uint32)
            is_pure &= _cell_indices(digests, subtable, width) == cell_indices
            recovered.append((table_ids[is_pure], digests[is_pure], signs[is_pure]))
            _insert(tables, table_ids[is_pure], digests[is_pure], -signs[is_pure])
        if not any(len(table_ids) for table_ids, _, _ in recovered[-N_SUBTABLES:]):
            break
    return *map(np.concatenate, zip(*recovered)), ~tables.view(np.uint64).any(
        axis=(1, 2)
    )


def _summarize_diff(
    text_ids: np.ndarray, digests: np.ndarray, signs: np.ndarray, n_old: np.ndarray
) -> dict:
    order = np.lexsort([digests.view(np.int64), text_ids])
    text_ids = text_ids[order]
    digests = digests.view(np.int64)[order]
    is_removed = signs[order] > 0
    n_shared = n_old - np.bincount(text_ids[is_removed], minlength=len(n_old))
    n_union = n_old + np.bincount(text_ids[~is_removed], minlength=len(n_old))
    return {
        "removed": to_list_array(digests[is_removed], text_ids[is_removed], len(n_old)),
        "added": to_list_array(digests[~is_removed], text_ids[~is_removed], len(n_old)),
        "likeness": np.divide(
            n_shared, n_union, out=np.ones(len(n_old)), where=n_union > 0
        ),
    }


def _serialize(tables: np.ndarray) -> list[bytes]:
    return [base64.b64encode(table) for table in tables.view(np.uint8)]


def _deserialize(fingerprints: Texts, width: int) -> np.ndarray:
    empty_table = bytes(N_SUBTABLES * width * CELL_DTYPE.itemsize)
    tables = [base64.b64decode(encoded) or empty_table for encoded in fingerprints]
    if any(len(table) != len(empty_table) for table in tables):
        raise ValueError(f"a fingerprint was not made with width {width}")
    return np.frombuffer(b"".join(tables), CELL_DTYPE).reshape(-1, N_SUBTABLES, width)
