"""Test exports, topics, services and shared scratch storage. Malformed lines are synthetic."""

import random
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr

from shelfwright.queries.loading import csv_infer_schema
from shelfwright.schemas import (
    EXPORT_SCHEMA,
    INDEX_SCHEMA,
    LISTING_SCHEMA,
    RECEIVED_SCHEMA,
    REVIEW_COL,
)
from shelfwright.scratch import scratch_scope, get_scratch_root, materialize
from shelfwright.sources.exports import csv_scan
from shelfwright.sources.locations import open_collection, open_index, open_topic
from shelfwright.sources.services import ServiceTable
from shelfwright.sources.topics import FileTopic, KafkaTopic
from tests.samples import HEADER, START, frame, make_listing, table, write_tables
from tests.support import nulls_first, collect_sorted_rows


def test_random_csv_records_round_trip(spark, tmp_path):
    rng = random.Random(0)
    lines, expected = [HEADER], []
    for _ in range(3000):
        texts = [
            "".join(rng.choices('a ,"\\#\t₹', k=rng.randrange(5))) for _ in range(18)
        ]
        texts = texts[: rng.randint(2, 18)]
        must_quote = ("," in text or text.startswith('"') for text in texts)
        quoted = [required or rng.random() < 0.3 for required in must_quote]
        fields = [
            '"' + t.replace('"', '""') + '"' if q else t for t, q in zip(texts, quoted)
        ]
        is_truncated = quoted[-1] and rng.random() < 0.5
        lines.append(",".join(fields)[: -1 if is_truncated else None])
        expected.append(tuple(text or None for text in (texts + [""] * 16)[:16]))
    (tmp_path / "a.csv").write_text("\n".join(lines))
    assert collect_sorted_rows(csv_scan(spark, str(tmp_path))) == sorted(
        expected, key=nulls_first
    )


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("rating,extra,product_id\n4.5,x,P1\n")
    (tmp_path / "b.csv").write_text("product_id,extra,rating\nP2,x,3\n")
    paths = [str(tmp_path / name) for name in ("a.csv", "b.csv")]
    schema = (
        EXPORT_SCHEMA[:1].add(EXPORT_SCHEMA["rating"]).add(EXPORT_SCHEMA["img_link"])
    )
    assert collect_sorted_rows(csv_scan(spark, paths, schema)) == [
        ("P1", "4.5", None),
        ("P2", "3", None),
    ]
    assert dict(csv_scan(spark, paths[0], schema=None).dtypes)["rating"] == "double"
    assert collect_sorted_rows(csv_scan(spark, str(tmp_path), None)) == [
        (3.0, "x", "P2"),
        (4.5, "x", "P1"),
    ]
    with pytest.raises(ValueError, match="lacks the columns product_name, category"):
        csv_scan(spark, paths)


def test_csv_reads_multiline_fields_when_enabled(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f'{HEADER}\nP1,"two\nlines"\n')
    export_df = csv_scan(spark, str(tmp_path), multi_line=True)
    assert collect_sorted_rows(export_df, "product_name") == [("two\nlines",)]


def test_schema_is_inferred_from_all_files(spark, tmp_path):
    files = {
        "a": [
            "small,large,real,text,none",
            '1,2,3,"two',
            "",
            'lines",""',
            " ",
            "-4,,5",
        ],
        "b": ["large,small,real,text,none", "3000000000,6,.5,7"],
    }
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    data_dir = write_tables(tmp_path, {"listing_csv_lines": lines[::-1]})
    assert collect_sorted_rows(csv_infer_schema(spark, data_dir)) == [
        ("large", "bigint", 3, 1, 0),
        ("none", "string", 3, 3, 0),
        ("real", "double", 3, 0, 0),
        ("small", "int", 3, 0, 0),
        ("text", "string", 3, 1, 1),
    ]


def test_offsets_increase_across_publishes(spark, tmp_path):
    topic = FileTopic(spark, str(tmp_path))
    assert topic.read().collect() == []
    for values in ([b"1"] * 20, [], [b"2"] * 20):
        topic.publish(
            table(
                spark, [(None, v) for v in values], "msg_key binary, msg_value binary"
            )
        )
    offsets, values = zip(*collect_sorted_rows(topic.read(), "msg_offset", "msg_value"))
    assert len(set(offsets)) == 40
    assert list(values) == [b"1"] * 20 + [b"2"] * 20


def test_kafka_options_and_columns(spark):
    topic = open_topic(spark, "kafka://a.example:9092/listings?maxOffsetsPerTrigger=5")
    assert topic.connection(subscribe=topic.name) == {
        "kafka.bootstrap.servers": "a.example:9092",
        "subscribe": "listings",
        "maxOffsetsPerTrigger": "5",
    }
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    messages = KafkaTopic.as_messages(table(spark, [(b"k", b"v", 3, 7, START)], schema))
    assert messages.schema == RECEIVED_SCHEMA
    assert collect_sorted_rows(messages.drop("sent_at")) == [(7, b"k", b"v", 3)]


def test_parses_database_and_collection_from_mongodb_url(spark):
    collection = open_collection(
        spark, "mongodb://db.example:27017/shop.listings?replicaSet=a"
    )
    assert collection.options == {
        "connection.uri": "mongodb://db.example:27017/?replicaSet=a",
        "database": "shop",
        "collection": "listings",
    }


def test_service_upsert_writes_one_row_per_key(spark):
    index = open_index(
        spark, "es://search.example:9200/listings?es.nodes.wan.only=true"
    )
    schema = f"{REVIEW_COL} long, n int, rating float, user_name string"
    updates_df = table(spark, [(1, 2, 4.0, None), (1, 1, 3.0, "a")], schema)
    with (
        mock.patch.object(DataFrameWriter, "save", autospec=True) as mock_save,
        mock.patch.object(DataFrameWriter, "options", autospec=True) as mock_options,
    ):
        mock_options.side_effect = lambda writer, **_: writer
        index.upsert(updates_df, "n")
    written_df = mock_save.call_args.args[0]._df
    assert written_df.columns == INDEX_SCHEMA.names
    assert collect_sorted_rows(written_df, REVIEW_COL, "rating", "user_name") == [
        (1, 4.0, "a")
    ]
    assert mock_options.call_args.kwargs.items() >= {
        ("es.nodes", "search.example:9200"),
        ("es.nodes.wan.only", "true"),
        ("es.resource", "listings"),
        ("es.mapping.id", REVIEW_COL),
        ("es.write.operation", "upsert"),
    }


def test_service_delete_reads_rows_before_overwriting(spark, tmp_path):
    fake_service = ServiceTable(
        spark, "json", {"path": str(tmp_path / "documents")}, LISTING_SCHEMA
    )
    listings = [make_listing(1), make_listing(2), make_listing(3, rating=None)]
    fake_service.replace(frame(spark, listings, LISTING_SCHEMA))
    fake_service.delete_where(expr(f"{REVIEW_COL} > 1 AND rating > 0"))
    assert collect_sorted_rows(fake_service.read(), REVIEW_COL) == [(1,), (3,)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_input_files(df) -> list[Path]:
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    unscoped_files = get_input_files(materialize(spark.range(3), "kept"))
    with scratch_scope():
        scoped_files = get_input_files(materialize(spark.range(3), "scoped"))
    root = spark.conf.get("spark.checkpoint.dir")
    assert unscoped_files and all(
        file.is_relative_to(root) and file.exists() for file in unscoped_files
    )
    assert scoped_files and not any(file.exists() for file in scoped_files)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    session = mock.Mock(**{"conf.get.return_value": None})
    session.sparkContext = mock.Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(session)
