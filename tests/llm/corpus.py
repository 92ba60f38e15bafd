"""Small test corpora. All text, credentials and toxic content are synthetic."""

import hashlib
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import table

SYLLABLES = {
    "aa": "ba na la ma ta ka ra sa an al".split(),
    "oo": "ön so ko do ü or os ot go vo".split(),
    "ii": "ти ни ли ки ри си ин ил ви ди".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 345 !?",
    "\x00nul\x00 in\x1ftext",
    "ÉCOLE İstanbul ΟΔΟΣ Straße e\u0301 \u0301",
    "no\u00a0break\u2028and\u3000wide \u00a0 spaces",
    "日本語の文章 👩\u200d👩\u200d👧 😀😀 \U0010ffff",
    "same same same same same same same",
    "a" * 5000,
]

# Names that collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = (
    "result key score ids keep count row document word anchor place verdict a.b".split()
)
CLASHING_COLUMNS += ["more", "reused", "words"]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    """Generate text in a synthetic language, with occasional punctuation and line breaks."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 1, 1], k=n_words)
    return "".join(word + sep for word, sep in zip(words, separators)).rstrip()


def documents(spark: SparkSession, texts, first_id: int = 0) -> DataFrame:
    rows = list(enumerate(texts, first_id))
    return table(spark, rows, "doc_id long, text string").repartition(2)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit(f"own {name}") for name in CLASHING_COLUMNS})


def read_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def write_corpus(
    data_dir: Path, texts: list, labels: list[tuple], benchmark_items: list[tuple]
) -> str:
    """Write the documents, labels (doc_id, quality, toxic) and benchmark (item_id, text) tables."""
    int64 = pa.int64()
    int32 = pa.int32()
    string = pa.string()
    langs = ["aa", "aa", "aa", None]
    tables = {
        "documents": (
            {
                "doc_id": int64,
                "text": string,
                "lang": string,
                "source": string,
                "n_chars": int64,
            },
            [
                (n, t, langs[n % 4], None, t and len(t) or None)
                for n, t in enumerate(texts)
            ],
        ),
        "labels": ({"doc_id": int64, "quality": int32, "toxic": int32}, labels),
        "benchmark": ({"item_id": int64, "text": string}, benchmark_items),
    }
    for name, (fields, rows) in tables.items():
        records = [dict(zip(fields, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(fields)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
