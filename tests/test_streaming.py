"""Test that streams recover from worst-case failures and match the output of an uninterrupted run."""

import re
from functools import partial
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import isnull, lit, xxhash64

from shelfwright.operators.messages import REJECT_SCHEMA, json_encode, payload_size
from shelfwright.plans.messaging import listing_history, publish_collection
from shelfwright.plans.refresh import full_refresh
from shelfwright.queries import (
    get_queries_by_name,
    indexing_sql,
    messaging_sql,
    steps_sql,
)
from shelfwright.queries.replay import (
    drain_without_commit,
    split_by_offset_range,
    replay,
)
from shelfwright.queries.workspace import Workspace
from shelfwright.schemas import (
    DICTIONARY_SCHEMA,
    MESSAGE_SCHEMA,
    RECEIVED_SCHEMA,
    REVIEW_COL,
    USER_COL,
)
from shelfwright.sources.exports import read_export_stream
from shelfwright.sources.locations import open_topic
from shelfwright.sources.models import get_or_pin_model
from shelfwright.sources.shards import KeyedTable
from shelfwright.sources.topics import FileTopic
from shelfwright.streaming import intake, monitors
from shelfwright.streaming.consumer import build_price_consumer, stream_upsert
from shelfwright.streaming.job import StreamJob
from tests.samples import HEADER, frame, message, table
from tests.support import (
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
)

ORDERED_STREAMS = """
    score_message_stream price_stream_restart stream_upsert retrain_and_stream stream_model_swap
    stream_department_prices stream_price_changes stream_drop_retries stream_topic_health
""".split()


@pytest.fixture
def file_by_file(as_if_large, with_settings, monkeypatch):
    """Write two files per delivery and read one per micro-batch. Yield a spy that counts batches."""
    with_settings({"spark.sql.shuffle.partitions": "2"})
    topic_factory = partial(FileTopic, options={"maxFilesPerTrigger": "1"})
    monkeypatch.setattr("shelfwright.queries.workspace.FileTopic", topic_factory)
    original_fn = StreamJob._run_batch
    with mock.patch.object(
        StreamJob, "_run_batch", autospec=True, side_effect=original_fn
    ) as batch_spy:
        yield batch_spy


@pytest.fixture
def space(spark, awkward_tables):
    return Workspace(spark, awkward_tables)


@pytest.fixture
def assert_result(awkward_tables):
    def assert_matches_sql(table, sql: str) -> None:
        expected = run_sql(sql, awkward_tables)
        actual_df = table.read()
        if "msg_value" in actual_df.columns:
            actual_df = actual_df.withColumn("n_bytes", payload_size())
        assert_same_table(actual_df.select(*expected.column_names).toArrow(), expected)

    return assert_matches_sql


def replay_with_crashes(space: Workspace, job, between_writes: bool = False) -> None:
    """Process three batches, leaving the second written but uncommitted so it is replayed."""
    first_batch, second_batch, third_batch = split_by_offset_range(space.messages, 3)
    space.topic.deliver(first_batch)
    job.drain()
    space.topic.deliver(second_batch)
    if between_writes:
        with mock.patch.object(
            KeyedTable, "upsert", side_effect=OSError("made-up outage")
        ):
            with pytest.raises(StreamingQueryException, match="made-up outage"):
                job.drain()
    drain_without_commit(job)
    space.topic.deliver(third_batch)
    job.drain()


def test_consumer_writes_exactly_once_after_crash(space, assert_result):
    index = space.new_index(space.index_documents)
    rejects = space.new_table("bad", REJECT_SCHEMA)
    consumer = build_price_consumer(
        space.topic, space.models, index, space.checkpoint, rejects
    )
    replay_with_crashes(space, consumer, between_writes=True)
    assert_result(index, messaging_sql.SCORE_MESSAGE_STREAM_SQL)
    assert_result(rejects, messaging_sql.STREAM_MESSAGE_REJECTS_SQL)
    assert rejects.read().drop("reason").exceptAll(space.topic.read()).isEmpty()


def test_retries_are_deduplicated_after_crash(space, assert_result):
    sends = space.new_table("sends", intake.SEND_SCHEMA)
    replay_with_crashes(
        space, intake.deduplicate_retries(space.topic, sends, space.checkpoint)
    )
    assert_result(sends, messaging_sql.STREAM_DROP_RETRIES_SQL)


def test_hourly_metrics_are_not_double_counted_on_replay(spark, space, assert_result):
    hourly_metrics = monitors.health_table(spark, space.path("hours"))
    replay_with_crashes(
        space,
        monitors.monitor_topic_health(space.topic, hourly_metrics, space.checkpoint),
    )
    assert_result(hourly_metrics, messaging_sql.STREAM_TOPIC_HEALTH_SQL)


def test_last_price_state_recovers_after_crash(space, assert_result):
    events = space.new_table("events", monitors.PRICE_CHANGE_SCHEMA)
    job = monitors.price_changes(space.topic, events, space.checkpoint)
    replay_with_crashes(space, job, between_writes=True)
    assert_result(events, messaging_sql.STREAM_PRICE_CHANGES_SQL)


def test_department_aggregates_recover_after_crash(space, assert_result):
    summary = space.new_table("summary", monitors.DEPARTMENT_SCHEMA)
    job = monitors.monitor_department_prices(
        space.topic, space.models, summary, space.checkpoint
    )
    replay_with_crashes(space, job, between_writes=True)
    assert_result(summary, messaging_sql.STREAM_DEPARTMENT_PRICES_SQL)


def test_average_recovers_after_infinite_prices_are_corrected(spark, space):
    def make_price_message(offset: int, review_id: int, price: bytes) -> dict:
        return message(
            offset,
            b'{"review_id_indexed":%d,"discounted_price":%s}' % (review_id, price),
        )

    summary = space.new_table("summary", monitors.DEPARTMENT_SCHEMA)
    job = monitors.monitor_department_prices(
        space.topic, space.models, summary, space.checkpoint
    )
    batches = [
        (
            [
                make_price_message(0, 1, b"1e999"),
                make_price_message(1, 2, b"1e999"),
                make_price_message(2, 3, b"0.5"),
            ],
            float("inf"),
        ),
        ([make_price_message(3, 1, b"1")], float("inf")),
        ([make_price_message(4, 2, b"0")], 0.5),
    ]
    for messages, expected_mean in batches:
        replay(frame(spark, messages, MESSAGE_SCHEMA), space.topic, job, n_runs=1)
        assert collect_sorted_rows(
            summary.read(), "n_reviews", "avg_discounted_price"
        ) == [(3, expected_mean)]


def test_subscription_persists_starting_offset_before_first_message(spark, space):
    sink = space.new_table("inbox", MESSAGE_SCHEMA)
    for offset in (1, 2):
        space.topic.deliver(frame(spark, [message(offset, b"x")], MESSAGE_SCHEMA))
        intake.ingest_messages(space.topic, sink, space.checkpoint).drain()
    assert collect_sorted_rows(sink.read(), "msg_offset") == [(2,)]


def test_new_checkpoint_is_not_treated_as_replay(spark, space):
    sink = space.new_table("inbox", MESSAGE_SCHEMA)
    space.topic.deliver(frame(spark, [message(1, b"x")], MESSAGE_SCHEMA))
    for checkpoint in ("first", "second"):
        intake.ingest_messages(
            space.topic, sink, space.path(checkpoint), "earliest"
        ).drain()
    assert sink.read().count() == 2


def test_republishing_does_not_change_index(space, assert_result):
    index = space.new_index()
    for _ in range(2):
        publish_collection(space.collection, space.topic)
    build_price_consumer(space.topic, space.models, index, space.checkpoint).drain()
    assert_result(index, messaging_sql.PRICE_STREAM_SQL)


def test_latest_publish_takes_precedence_across_micro_batches(
    spark, space, assert_result
):
    index = space.new_index()
    topic = open_topic(spark, space.path("topic?maxFilesPerTrigger=2"))
    for listings in (space.listings.withColumn(USER_COL, lit(-1)), space.listings):
        topic.publish(json_encode(listings.repartition(3)))
    build_price_consumer(topic, space.models, index, space.checkpoint).drain()
    assert index.version() == 2
    assert_result(index, messaging_sql.PRICE_STREAM_SQL)


@pytest.mark.parametrize("name", ORDERED_STREAMS)
def test_single_file_batches_do_not_change_results(
    spark, awkward_tables, file_by_file, name
):
    query = get_queries_by_name()[name]
    result_df = query(spark, awkward_tables)
    assert file_by_file.call_count >= 4
    if get_reference_sql(query):
        assert_same_table(
            result_df.toArrow(), run_sql(get_reference_sql(query), awkward_tables)
        )
    else:
        history_df = listing_history(Workspace(spark, awkward_tables).messages)
        latest_by_review = {
            row[0]: row
            for row in collect_sorted_rows(
                history_df, REVIEW_COL, "msg_offset", "discounted_price"
            )
        }
        assert collect_sorted_rows(
            result_df, REVIEW_COL, "last_offset", "discounted_price"
        ) == list(latest_by_review.values())


def test_late_update_fills_nulls_without_overwriting_newer_values(spark, space):
    schema = "id long, version long, name string, price int"
    source_dir = space.path("updates")
    target = KeyedTable(spark, space.path("target"), None, "id")
    target.replace(table(spark, [(1, 99, "stored", 1), (2, 99, "stored", 2)], schema))
    batches = [
        [(1, 5, "five", None), (1, 1, None, 10)],
        [(1, 3, "three", 30), (2, 3, None, 20)],
        [(1, 2, "two", 20), (3, 0, "new", None)],
    ]
    for rows in batches:
        table(spark, rows, schema).write.mode("append").parquet(source_dir)
        stream = spark.readStream.schema(schema).parquet(source_dir)
        job = stream_upsert(stream, target, space.checkpoint, "version")
        drain_without_commit(job)
        job.drain()
    assert collect_sorted_rows(target.read()) == [
        (1, 5, "five", 30),
        (2, 3, "stored", 20),
        (3, 0, "new", None),
    ]


def test_out_of_order_offsets_produce_same_index_as_ordered_stream(
    spark, space, assert_result
):
    source_dir = space.path("scattered")
    index = space.new_index(space.index_documents)
    listings = listing_history(space.messages)
    listings.repartition(3, "msg_offset").write.parquet(source_dir)
    reader = spark.readStream.schema(listings.schema).option("maxFilesPerTrigger", 1)
    stream_upsert(reader.parquet(source_dir), index, space.checkpoint).drain()
    assert index.version() == 3
    assert_result(index, steps_sql.STREAM_UPSERT_SQL)


def test_documented_batch_limit_preserves_offset_order(spark, space, as_if_large):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    option, value = re.search(r"shop/topic\?(\w+)=(\w+)", readme).groups()
    space.topic.deliver(space.messages.orderBy(xxhash64("msg_offset")))
    for limit, n_batches in ((value, 1), ("1", 4)):
        topic, batches = open_topic(spark, space.path(f"topic?{option}={limit}")), []
        stream = topic.subscribe(space.path(limit), "earliest").select("msg_offset")
        StreamJob(
            stream,
            space.path(limit),
            lambda df, _: batches.append(collect_sorted_rows(df)),
        ).drain()
        assert len(batches) == n_batches
        assert sum(batches, []) == collect_sorted_rows(space.messages, "msg_offset")
    with pytest.raises(ValueError, match="does not follow"):
        space.topic.deliver(space.messages)


def test_offsets_are_compared_within_a_partition(spark, space):
    def make_price_message(
        partition: int, offset: int, minutes: int, price: int
    ) -> dict:
        payload = {
            "review_id_indexed": 1,
            "product_id_indexed": 1,
            "discounted_price": price,
        }
        return message(offset, payload, minutes) | {"msg_partition": partition}

    source_dir = space.path("partitioned")
    hourly_metrics = monitors.health_table(spark, space.path("hours"))
    events = space.new_table("events", monitors.PRICE_CHANGE_SCHEMA)
    first_batch = [make_price_message(0, 0, 50, 10), make_price_message(1, 7, 0, 20)]
    batches = first_batch, [
        make_price_message(0, 8, 5, 10),
        make_price_message(1, 8, 5, 30),
    ]
    for batch in batches:
        frame(spark, batch, RECEIVED_SCHEMA).write.mode("append").parquet(source_dir)
        stream = spark.readStream.schema(RECEIVED_SCHEMA).parquet(source_dir)
        topic = mock.Mock(**{"subscribe.return_value": stream})
        monitors.monitor_topic_health(
            topic, hourly_metrics, space.path("health")
        ).drain()
        monitors.price_changes(topic, events, space.path("changes")).drain()
    assert collect_sorted_rows(hourly_metrics.read(), "n_messages", "n_late") == [
        (4, 1)
    ]
    assert collect_sorted_rows(events.read()) == [(1, 8, 1, 7, 20, 30)]


def test_retry_lookup_scans_only_relevant_hours_for_late_messages(spark, space):
    sends = space.new_table("sends", intake.SEND_SCHEMA)
    hourly_df = frame(
        spark, [message(n, b"x", 60 * n) for n in range(200)], MESSAGE_SCHEMA
    )
    replay(
        hourly_df,
        space.topic,
        intake.deduplicate_retries(space.topic, sends, space.checkpoint),
        n_runs=1,
    )
    candidates_df = intake.read_sends_for_hours(
        sends, hourly_df.filter("msg_offset IN (0, 199)")
    )
    assert "PushedFilters: [In(sent_hour" in get_physical_plan(candidates_df)
    assert collect_sorted_rows(candidates_df, "msg_offset") == [(0,), (199,)]


def test_restart_reuses_pinned_model_and_idf_weights(spark, space, assert_result):
    scores = space.new_table("scores", monitors.SIMILARITY_SCHEMA)
    index = space.new_index()
    index.replace(space.index_documents)
    load_model = mock.Mock(
        side_effect=[space.models.load(), AssertionError("obtained again")]
    )
    collections = space.listings, space.listings.withColumn(
        "about_product", lit("changed")
    )
    for batch, listings in zip(split_by_offset_range(space.messages, 2), collections):
        space.topic.deliver(batch)
        models = get_or_pin_model(spark, space.checkpoint, load_model)
        build_price_consumer(space.topic, models, index, space.checkpoint).drain()
        monitors.monitor_anchor_similarity(
            space.topic, listings, 1, scores, space.path("scoring")
        ).drain()
    assert_result(index, messaging_sql.SCORE_MESSAGE_STREAM_SQL)
    assert_result(scores, messaging_sql.STREAM_ANCHOR_SIMILARITY_SQL)


def test_full_refresh_discards_backlog_from_interrupted_refresh(space, assert_result):
    collection = space.new_collection()
    index = space.new_index(space.index_documents)
    dictionaries = space.new_table("ids", DICTIONARY_SCHEMA)
    space.topic.subscribe(space.checkpoint, "earliest")
    publish_collection(space.collection, space.topic)
    full_refresh(
        space.export,
        collection,
        dictionaries,
        space.topic,
        space.models,
        index,
        space.checkpoint,
    )
    assert_result(index, indexing_sql.FULL_REFRESH_SQL)
    assert index.read().filter(isnull("review_content")).isEmpty()


def test_multi_batch_backlog_rewrites_index_once(spark, space, as_if_large):
    topic = FileTopic(spark, space.path("backlog"), {"maxFilesPerTrigger": "1"})
    for start_id in range(3):
        listings = spark.range(start_id, 3, numPartitions=1).toDF(REVIEW_COL)
        topic.publish(json_encode(listings.withColumn(USER_COL, lit(start_id))))
    index = space.new_index(spark.range(2, 4).toDF(REVIEW_COL))
    with mock.patch.object(
        index, "_write_shards", wraps=index._write_shards
    ) as write_spy:
        build_price_consumer(topic, space.models, index, space.checkpoint).drain()
    assert write_spy.call_count == 1
    assert collect_sorted_rows(index.read(), REVIEW_COL, USER_COL) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, None),
    ]


def test_later_csv_row_replaces_existing_row_only_if_it_sorts_first(
    spark, space, tmp_path
):
    reviews = intake.review_table(spark, space.path("reviews"))
    job = intake.ingest_exports(
        read_export_stream(spark, str(tmp_path)), reviews, space.checkpoint
    )
    for name, prices in {"a.csv": ("9", "20"), "b.csv": ("10", "3")}.items():
        lines = [
            f"P,n,A,{price},1,1,1,1,d,U,u,R{n},t,c" for n, price in enumerate(prices)
        ]
        (tmp_path / name).write_text("\n".join([HEADER, *lines]))
        drain_without_commit(job)
        job.drain()
    assert collect_sorted_rows(reviews.read(), "review_id", "discounted_price") == [
        ("R0", 10),
        ("R1", 20),
    ]
