"""Run vectorised kernels over DataFrame text columns in batches of a few megabytes."""

import pickle
from collections.abc import Callable, Collection, Iterator, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwright.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
)

# Target input size per kernel call, to bound memory usage. A slice may exceed it by one text.
SLICE_BYTES = 2**20
# Per-row overhead added to the text size, so that a slice's row count is also bounded.
ROW_BYTES = 64
# Arrow batch size, unless configured in the session. Spark's default is tuned for narrow rows.
BATCH_BYTES = 2**23

WHITESPACE = b" \t\n\x0b\x0c\r"
# Matches the seed of Spark's `xxhash64`.
HASH_SEED = 42

Columns = Mapping[str, object]


class Texts:
    """UTF-8 texts in a contiguous buffer; text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    def __init__(self, data: bytes, offsets: np.ndarray):
        self.data = data
        self.offsets = offsets

    @classmethod
    def of(cls, array: pa.Array) -> "Texts":
        """Build from an Arrow string or binary array that contains no nulls."""
        if not len(array):
            return cls(b"", np.zeros(1, np.int64))
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    @classmethod
    def joined(cls, texts: Collection[bytes]) -> "Texts":
        return cls(b"".join(texts), lengths_to_offsets([len(text) for text in texts]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        offsets = self.offsets.tolist()
        return (self.data[start:end] for start, end in zip(offsets, offsets[1:]))

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def hashes(self) -> np.ndarray:
        """Return each text's Spark-compatible `xxhash64` as an unsigned integer."""
        return np.array(
            [xxhash.xxh64_intdigest(text, HASH_SEED) for text in self], np.uint64
        )

    def ascii_lower(self) -> "Texts":
        return Texts(self.data.lower(), self.offsets)

    def words(self, separators: bytes = WHITESPACE) -> "Words":
        """Tokenize each text into maximal runs of non-separator bytes."""
        is_word_byte = bytes(code not in separators for code in range(256))
        in_word = np.frombuffer(self.data.translate(is_word_byte), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        return Words(self, starts, np.flatnonzero(in_word & ~continues_word[1:]) + 1)


class Words:
    """Byte ranges of the words in a `Texts` buffer; `offsets[i]` indexes text `i`'s first word."""

    def __init__(self, texts: Texts, starts: np.ndarray, ends: np.ndarray):
        self.texts = texts
        self.starts = starts
        self.ends = ends
        self.offsets = np.searchsorted(starts, texts.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        return offsets_to_parent_indices(self.offsets)

    def to_arrow(self) -> pa.Array:
        boundaries = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        gaps_and_words = Texts(self.texts.data, boundaries).to_arrow()
        return gaps_and_words.take(np.arange(1, len(gaps_and_words), 2))

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def index_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in a `large_binary` vocabulary, or -1 if it is missing."""
        return pc.index_in(self.to_arrow(), vocabulary).fill_null(-1).to_numpy()

    def hashes(self) -> np.ndarray:
        vocabulary, indices = self.distinct()
        return Texts.of(vocabulary).hashes()[indices]


def share(spark: SparkSession, value) -> Broadcast:
    """Broadcast an object from this package whose class may not be importable on the workers.

    Each worker deserializes it once, so its cached state is reused across tasks.
    """

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def whole_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def make_text_udf(
    kernel: Callable[..., Columns], schema_ddl: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps one or more text columns to a struct matching `schema_ddl`.

    `kernel` receives a `Texts` for each text column, followed by an Arrow array for each extra
    column in `beside`. It returns a mapping from field name to an array with one value per row.
    """
    schema, arrow_schema = _parse_schemas(schema_ddl)

    def apply_udf(
        *texts: Column | str, beside: Collection[Column | str] = ()
    ) -> Column:
        n_texts = len(texts)

        def apply_kernel(*columns: pa.Array) -> pa.Array:
            results = []
            for rows in _slices(columns[:n_texts], slice_bytes):
                chunks = [column[rows] for column in columns]
                result = kernel(*map(Texts.of, chunks[:n_texts]), *chunks[n_texts:])
                results.append(_as_batch(result, arrow_schema))
            return pa.concat_batches(results).to_struct_array()

        # Mark as nondeterministic so the optimizer doesn't rerun the UDF to filter on its result.
        udf = arrow_udf(apply_kernel, schema).asNondeterministic()
        return udf(*map(whole_text, texts), *beside)

    return apply_udf


def map_texts(
    df: DataFrame,
    kernel: Callable[[Texts, pa.RecordBatch], Columns],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `kernel` to each slice's `text` and record batch. It may emit any number of rows."""
    schema, arrow_schema = _parse_schemas(schema_ddl)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _slices([batch["text"]], slice_bytes):
                yield _as_batch(
                    kernel(Texts.of(batch["text"][rows]), batch[rows]), arrow_schema
                )

    return df.withColumn("text", whole_text()).mapInArrow(apply_kernel, schema)


def _parse_schemas(schema_ddl: str) -> tuple[StructType, pa.Schema]:
    conf = SparkSession.active().conf
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(conf_key, None) is None:
        conf.set(conf_key, BATCH_BYTES)
    schema = StructType.fromDDL(schema_ddl)
    return schema, to_arrow_schema(schema)


def _slices(columns, slice_bytes: int) -> Iterator[slice]:
    sizes = sum(
        pc.binary_length(column).to_numpy().astype(np.int64) for column in columns
    )
    boundaries = run_offsets(
        lengths_to_offsets(sizes + ROW_BYTES)[:-1] // slice_bytes
    ).tolist()
    return map(slice, boundaries, boundaries[1:])


def _as_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_array(columns[field.name], field.type) for field in schema], schema
    )
