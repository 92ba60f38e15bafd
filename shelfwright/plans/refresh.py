"""End-to-end refresh, from a new export to a scored search index."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfwright.plans.ingest import LoadReport, load_export
from shelfwright.plans.messaging import publish_collection
from shelfwright.sources.models import ModelStore
from shelfwright.sources.tables import DocumentStore, Table
from shelfwright.sources.topics import Topic
from shelfwright.streaming.consumer import build_price_consumer


def full_refresh(
    export: DataFrame,
    collection: DocumentStore,
    dictionaries: Table,
    topic: Topic,
    model_store: ModelStore,
    index: DocumentStore,
    checkpoint: str,
) -> LoadReport:
    """Load an export, truncate the index, and repopulate it through the topic.

    A load reassigns every id, which invalidates both the indexed documents and any messages left
    unconsumed by an interrupted run. That backlog is skipped before the index is truncated.
    """
    # Fail fast if there is no usable model, before the index is truncated.
    model_store.load()
    report = load_export(export, collection, dictionaries)
    consumer = build_price_consumer(
        topic, model_store, index, checkpoint, starting="latest"
    )
    consumer.skip_backlog()
    index.delete_where(lit(True))
    publish_collection(collection, topic)
    consumer.drain()
    return report
