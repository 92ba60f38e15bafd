"""Run a job. A collection, index or topic is a folder, or a mongodb://, es:// or kafka:// URL."""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from shelfwright import queries
from shelfwright.operators.hashed_vectors import DEFAULT_BUCKETS
from shelfwright.operators.messages import REJECT_SCHEMA
from shelfwright.plans import index_upkeep, ingest, messaging, similarity, training
from shelfwright.plans.refresh import full_refresh
from shelfwright.schemas import DICTIONARY_SCHEMA, LISTING_SCHEMA, RECEIVED_SCHEMA
from shelfwright.scratch import scratch_scope
from shelfwright.session import build_session
from shelfwright.sources.exports import read_export, read_export_stream
from shelfwright.sources.locations import (
    CONNECTOR_PACKAGES,
    open_collection,
    open_index,
    open_topic,
)
from shelfwright.sources.models import ModelStore, get_or_pin_model
from shelfwright.sources.tables import DocumentStore, Table
from shelfwright.streaming import intake, monitors
from shelfwright.streaming.consumer import build_price_consumer
from shelfwright.streaming.job import StreamJob

# What `watch` can keep a table of, and the options that each needs.
WATCH_REQUIRED_ARGS = {
    "exports": ["folder"],
    "messages": ["topic"],
    "rejects": ["topic"],
    "sends": ["topic"],
    "health": ["topic"],
    "price-changes": ["topic"],
    "departments": ["topic", "model"],
    "similarity": ["topic", "collection"],
}


class JobFailed(Exception):
    """A job could not do what was asked, for a reason that needs no stack trace."""


def land(spark: SparkSession, args: Namespace) -> None:
    """Store the records of CSV files as they are, and describe their columns."""
    target = Table(spark, args.target)
    ingest.land_csv(args.folder, target, args.infer_types, args.multi_line)
    for column in ingest.describe_columns(target.read()).collect():
        _print_metrics(column.asDict())


def load(spark: SparkSession, args: Namespace) -> None:
    """Replace the collection with a cleaned export, numbering all ids afresh."""
    _print_metrics(ingest.load_export(*_resolve_load_args(spark, args))._asdict())


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge an export into the collection, keeping the ids that are in use."""
    report, _ = ingest.merge_export(*_resolve_load_args(spark, args))
    _print_metrics(report._asdict())


def publish(spark: SparkSession, args: Namespace) -> None:
    """Send every document of the collection to the topic."""
    messaging.publish_collection(
        _open_existing_collection(spark, args), open_topic(spark, args.topic)
    )


def consume(spark: SparkSession, args: Namespace) -> None:
    """Price the listings that arrive on the topic and upsert them into the index."""
    models = _open_model_store(spark, args)
    consumer = build_price_consumer(
        open_topic(spark, args.topic),
        (
            get_or_pin_model(spark, args.checkpoint, models.load)
            if args.pin_model
            else models
        ),
        open_index(spark, args.index),
        args.checkpoint,
        Table(spark, args.rejects or f"{args.checkpoint}/rejects", REJECT_SCHEMA),
        args.starting,
    )
    _run_stream(consumer, args.every)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from the topic, or from a folder in which CSV exports arrive."""
    _run_stream(_build_stream_job(spark, args), args.every)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Load an export, empty the index, and fill it again through the topic."""
    report = full_refresh(
        *_resolve_load_args(spark, args),
        open_topic(spark, args.topic),
        _open_model_store(spark, args),
        open_index(spark, args.index),
        args.checkpoint,
    )
    _print_metrics(report._asdict())


def similar(spark: SparkSession, args: Namespace) -> None:
    """List the documents whose descriptions are closest to one product's."""
    listings = _open_existing_collection(spark, args).read(LISTING_SCHEMA)
    similarity.similar_documents(listings, args.anchor, args.size, args.buckets).show(
        args.size
    )


def purge(spark: SparkSession, args: Namespace) -> None:
    """Delete every document of each index, keeping the indexes."""
    outcomes = index_upkeep.purge_indexes(
        {at: open_index(spark, at, None) for at in args.indexes}
    )
    for outcome in outcomes:
        _print_metrics(outcome._asdict())
    if any(outcome.error for outcome in outcomes):
        raise JobFailed("not every index was purged")


def delete(spark: SparkSession, args: Namespace) -> None:
    """Delete the index documents that meet a SQL condition."""
    _require_existing_store(
        open_index(spark, args.index, None), args.index
    ).delete_where(expr(args.where))


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Price and insert the documents of the collection that the index lacks."""
    listings = _open_existing_collection(spark, args).read(LISTING_SCHEMA)
    forest = _open_model_store(spark, args).load()
    index_upkeep.backfill(open_index(spark, args.index), listings, forest)


def rescore(spark: SparkSession, args: Namespace) -> None:
    """Price every document of the index with the current model."""
    index = _require_existing_store(open_index(spark, args.index), args.index)
    index_upkeep.rescore(index, _open_model_store(spark, args).load())


def train(spark: SparkSession, args: Namespace) -> None:
    """Train a price model and save it as the newest; a running consumer switches to it."""
    listings = _open_existing_collection(spark, args).read(LISTING_SCHEMA)
    settings = training.ForestSettings(args.label, args.seed)
    report = training.train_and_evaluate(
        listings, ModelStore(spark, args.model), settings
    )
    if report.predictions.isEmpty():
        raise JobFailed(f"no review to train on has a {args.label}")
    _print_metrics({"test_mae": report.test_mae})


def query(spark: SparkSession, args: Namespace) -> None:
    """Run any query by name on a folder of input tables."""
    result = queries.get_queries_by_name()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    def table(schema: StructType) -> Table:
        return Table(spark, args.target, schema)

    for option in WATCH_REQUIRED_ARGS[args.what]:
        if getattr(args, option) is None:
            raise JobFailed(f"watching {args.what} needs --{option}")
    checkpoint = args.checkpoint
    if args.what == "exports":
        reviews = intake.review_table(spark, args.target)
        return intake.ingest_exports(
            read_export_stream(spark, args.folder), reviews, checkpoint
        )
    topic = open_topic(spark, args.topic)
    match args.what:
        case "messages":
            return intake.ingest_messages(topic, table(RECEIVED_SCHEMA), checkpoint)
        case "rejects":
            return intake.route_rejects(topic, table(REJECT_SCHEMA), checkpoint)
        case "sends":
            return intake.deduplicate_retries(
                topic, table(intake.SEND_SCHEMA), checkpoint
            )
        case "health":
            hours = monitors.health_table(spark, args.target)
            return monitors.monitor_topic_health(topic, hours, checkpoint)
        case "price-changes":
            return monitors.price_changes(
                topic, table(monitors.PRICE_CHANGE_SCHEMA), checkpoint
            )
        case "departments":
            summary = table(monitors.DEPARTMENT_SCHEMA)
            return monitors.monitor_department_prices(
                topic, _open_model_store(spark, args), summary, checkpoint
            )
        case _:
            listings = _open_existing_collection(spark, args).read()
            scores = table(monitors.SIMILARITY_SCHEMA)
            return monitors.monitor_anchor_similarity(
                topic, listings, args.anchor, scores, checkpoint
            )


def _run_stream(job: StreamJob, interval: str | None) -> None:
    if interval is None:
        job.drain()
    else:
        with job.running(interval) as stream:
            stream.awaitTermination()


def _open_model_store(spark: SparkSession, args: Namespace) -> ModelStore:
    models = ModelStore(spark, args.model)
    if not models.exists():
        raise JobFailed(f"there is no price model at {args.model}")
    return models


def _resolve_load_args(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DocumentStore, Table]:
    return (
        read_export(spark, args.source, args.format, args.multi_line),
        open_collection(spark, args.collection),
        Table(spark, args.dictionaries, DICTIONARY_SCHEMA),
    )


def _open_existing_collection(spark: SparkSession, args: Namespace) -> DocumentStore:
    return _require_existing_store(
        open_collection(spark, args.collection), args.collection
    )


def _require_existing_store(store: DocumentStore, location: str) -> DocumentStore:
    if not store.exists():
        raise JobFailed(f"there is no table at {location}")
    return store


def _print_metrics(figures: dict) -> None:
    print(json.dumps(figures))


def build_parser() -> argparse.ArgumentParser:
    needs = "; ".join(
        f"{scheme}:// needs {name}" for scheme, name in CONNECTOR_PACKAGES.items()
    )
    spanning = "let quoted CSV fields span lines"
    parser = argparse.ArgumentParser(
        prog="shelfwright", description=__doc__, epilog=needs
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--trace", action="store_true", help="show where an input was refused"
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(job: Callable, *required: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        options.set_defaults(job=job)
        for name in required:
            options.add_argument(f"--{name}", required=True)
        if "source" in required:
            options.add_argument(
                "--format", default="csv", help="the export's file format"
            )
            options.add_argument("--multi-line", action="store_true", help=spanning)
        return options

    loading = "source", "collection", "dictionaries"
    consuming = "topic", "model", "index", "checkpoint"
    keep_running = "keep running, with a batch at an interval such as '10 seconds'"
    options = command(land, "folder", "target")
    options.add_argument(
        "--infer-types", action="store_true", help="take any columns, typed"
    )
    options.add_argument("--multi-line", action="store_true", help=spanning)
    command(load, *loading)
    command(merge, *loading)
    command(publish, "collection", "topic")
    options = command(consume, *consuming)
    options.add_argument(
        "--rejects", help="where invalid messages go (CHECKPOINT/rejects)"
    )
    options.add_argument(
        "--pin-model", action="store_true", help="keep the first start's model"
    )
    options.add_argument(
        "--starting", choices=("earliest", "latest"), default="earliest"
    )
    options.add_argument("--every", help=keep_running)
    options = command(watch, "target", "checkpoint")
    options.add_argument("what", choices=WATCH_REQUIRED_ARGS)
    for name in ("topic", "folder", "model", "collection"):
        options.add_argument(f"--{name}")
    options.add_argument("--anchor", type=int, default=similarity.DEFAULT_ANCHOR)
    options.add_argument("--every", help=keep_running)
    command(refresh, *loading, *consuming)
    options = command(similar, "collection")
    options.add_argument("--anchor", type=int, default=similarity.DEFAULT_ANCHOR)
    options.add_argument("--size", type=int, default=similarity.PAGE_SIZE)
    options.add_argument("--buckets", type=int, default=DEFAULT_BUCKETS)
    command(purge).add_argument("indexes", nargs="+")
    command(delete, "index", "where")
    command(backfill, "collection", "model", "index")
    command(rescore, "model", "index")
    options = command(train, "collection", "model")
    options.add_argument("--label", default=training.ForestSettings.label)
    options.add_argument("--seed", type=int, default=training.ForestSettings.seed)
    options = command(query, "data")
    options.add_argument(
        "name",
        choices=queries.get_queries_by_name(),
        metavar="name",
        help="%(choices)s",
    )
    options.add_argument(
        "--output", help="a new folder for the whole result, instead of a preview"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log = logging.getLogger("shelfwright")
    log.setLevel(logging.INFO)
    try:
        with scratch_scope():
            args.job(
                SparkSession.getActiveSession() or build_session(args.master), args
            )
    except (JobFailed, AnalysisException, ValueError) as failure:
        log.error("%s", str(failure).strip().partition("\n")[0], exc_info=args.trace)
        return 1
    return 0
