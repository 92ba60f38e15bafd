"""Streaming jobs that monitor topic health, price changes, department prices and similarity.

State is stored in tables rather than bounded by a watermark, so late messages are never dropped.
Each micro-batch reads only the shards that contain its keys and writes only its own rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    log2,
    pmod,
    rint,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from shelfwright.functions.parsing import department
from shelfwright.operators.dedup import latest_row, latest_values
from shelfwright.operators.hashed_vectors import AnchorScorer
from shelfwright.operators.messages import (
    select_valid_messages,
    json_decode,
    payload_size,
)
from shelfwright.operators.ordering import preceding_max
from shelfwright.schemas import PARTITION_COL, PRODUCT_COL, REVIEW_COL, record
from shelfwright.scratch import materialize
from shelfwright.sources.models import ModelStore
from shelfwright.sources.shards import KeyedTable
from shelfwright.sources.tables import Table
from shelfwright.sources.topics import Topic
from shelfwright.streaming.job import StreamJob

_HEALTH_COUNTS = ("n_messages", "n_empty", "n_keyless", "n_bytes", "n_late")
HEALTH_SCHEMA = record(
    hour_start=TimestampType(), **dict.fromkeys(_HEALTH_COUNTS, LongType())
)
PRICE_CHANGE_SCHEMA = record(
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    product_id_indexed=LongType(),
    previous_offset=LongType(),
    old_price=FloatType(),
    new_price=FloatType(),
)
SIMILARITY_SCHEMA = record(
    msg_offset=LongType(), review_id_indexed=LongType(), similarity=DoubleType()
)
_MAGNITUDE_BAND_SCHEMA = record(
    scale=DoubleType(),
    n_reviews=LongType(),
    scaled_price=DoubleType(),
    prediction=DoubleType(),
)
DEPARTMENT_SCHEMA = record(
    department=StringType(),
    n_reviews=LongType(),
    avg_discounted_price=DoubleType(),
    avg_optimized_price=DoubleType(),
    bands=ArrayType(_MAGNITUDE_BAND_SCHEMA),
)
_MAX_EVENT_TIME_SCHEMA = record(msg_partition=IntegerType(), micros=LongType())
_SERIES_KEY_SCHEMA = record(product_id_indexed=LongType(), msg_partition=IntegerType())
_LAST_PRICE_SCHEMA = record(
    series=_SERIES_KEY_SCHEMA, msg_offset=LongType(), price=FloatType()
)
_REVIEW_STATE_SCHEMA = record(
    review_id_indexed=LongType(),
    department=StringType(),
    price=FloatType(),
    prediction=DoubleType(),
)

_MICROS_PER_MINUTE = 60_000_000


def health_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the sink for `monitor_topic_health`: counts per UTC hour, summed across batches."""
    merge = partial(latest_values, aggregates=dict.fromkeys(_HEALTH_COUNTS, F.sum))
    return KeyedTable(spark, path, HEALTH_SCHEMA, "hour_start", merge)


def monitor_topic_health(
    topic: Topic, sink: KeyedTable, checkpoint: str, late_minutes: int = 10
) -> StreamJob:
    """Count messages, bytes, and empty, keyless and late messages per event-time hour.

    A message is late if its event time is more than `late_minutes` behind that of any lower
    offset in the same partition.
    """
    max_event_time_table = Table(
        sink.spark, f"{checkpoint}/newest-times", _MAX_EVENT_TIME_SCHEMA
    )
    messages = topic.subscribe(checkpoint, "earliest").select(
        PARTITION_COL,
        "msg_offset",
        unix_micros("sent_at").alias("micros"),
        isnull("msg_key").alias("is_keyless"),
        coalesce(payload_size(), lit(0)).alias("size"),
    )
    hour_start = timestamp_micros(
        col("micros") - pmod("micros", 60 * _MICROS_PER_MINUTE)
    )

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        # Stored event times have a null offset, so they sort before their partition's messages.
        event_times = batch.unionByName(
            max_event_time_table.read(), allowMissingColumns=True
        )
        with_prior_max = preceding_max(
            event_times,
            ["msg_offset"],
            "micros",
            "newest_before",
            group=[PARTITION_COL],
        )
        delay = col("newest_before") - col("micros")
        hourly_counts = (
            with_prior_max.dropna(subset="msg_offset")
            .groupBy(hour_start.alias("hour_start"))
            .agg(
                count("*").alias("n_messages"),
                count_if(col("size") == 0).alias("n_empty"),
                count_if("is_keyless").alias("n_keyless"),
                F.sum("size").alias("n_bytes"),
                count_if(delay > late_minutes * _MICROS_PER_MINUTE).alias("n_late"),
            )
        )
        sink.upsert(hourly_counts, label=batch_label)
        max_event_time_table.replace(
            event_times.groupBy(PARTITION_COL).agg(F.max("micros").alias("micros")),
            batch_label,
        )

    return StreamJob(messages, checkpoint, write_batch)


def price_changes(topic: Topic, sink: Table, checkpoint: str) -> StreamJob:
    """Append a change event whenever a product's price differs from that in its previous message.

    Ordering is only guaranteed within a partition, so prices are compared per partition.
    """
    last_price_table = KeyedTable(
        sink.spark,
        f"{checkpoint}/last-prices",
        _LAST_PRICE_SCHEMA,
        "series",
        latest_row,
    )
    listings = select_valid_messages(
        json_decode(topic.subscribe(checkpoint, "earliest"))
    )
    priced_listings = listings.dropna(subset=[PRODUCT_COL, "discounted_price"])
    prices = priced_listings.select(
        struct(*_SERIES_KEY_SCHEMA.names), "msg_offset", "discounted_price"
    )

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        batch = materialize(batch, "prices")
        quotes = batch.unionByName(last_price_table.read_keys(batch))
        quotes = quotes.select("series.*", struct("msg_offset", "price").alias("quote"))
        with_previous = preceding_max(
            quotes, ["quote.msg_offset"], "quote", "previous", _SERIES_KEY_SCHEMA.names
        )
        changes = with_previous.filter(
            col("quote.price") != col("previous.price")
        ).select(
            PARTITION_COL, "quote.msg_offset", PRODUCT_COL, "previous.*", "quote.price"
        )
        # Write the events before updating state, because they depend on the pre-batch prices.
        sink.append(changes.toDF(*PRICE_CHANGE_SCHEMA.names), batch_label)
        last_price_table.upsert(batch, "msg_offset", batch_label)

    return StreamJob(prices.toDF(*_LAST_PRICE_SCHEMA.names), checkpoint, write_batch)


def monitor_department_prices(
    topic: Topic, model_store: ModelStore, sink: Table, checkpoint: str
) -> StreamJob:
    """Maintain the average discounted and optimized prices per department.

    Only the latest message for each review counts. Each batch updates the stored sums
    incrementally, retracting its reviews' previous states and adding the new ones.
    """
    state_table = KeyedTable(
        sink.spark,
        f"{checkpoint}/review-states",
        _REVIEW_STATE_SCHEMA,
        REVIEW_COL,
        latest_row,
    )

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        model = model_store.load()
        model_input = batch.select(
            REVIEW_COL,
            "msg_offset",
            department().alias("department"),
            col("discounted_price").alias("price"),
            *model.features,
        )
        new_states = model.predict(
            latest_row(model_input, REVIEW_COL, "msg_offset"), "prediction"
        )
        new_states = materialize(
            new_states.select(*_REVIEW_STATE_SCHEMA.names), "review-states"
        )
        stored_bands = sink.read().select("department", inline("bands"))
        deltas = _to_magnitude_bands(new_states, 1).union(
            _to_magnitude_bands(state_table.read_keys(new_states), -1)
        )
        # Write the summary before updating state, because it depends on the pre-batch states.
        sink.replace(
            _aggregate_by_department(stored_bands.unionByName(deltas)), batch_label
        )
        state_table.upsert(new_states, label=batch_label)

    listings = select_valid_messages(
        json_decode(topic.subscribe(checkpoint, "earliest"))
    )
    return StreamJob(listings, checkpoint, write_batch)


def _to_magnitude_bands(states: DataFrame, sign: int) -> DataFrame:
    """Convert review states to signed deltas for the department sums, banded by price magnitude.

    With a single running sum, a huge misparsed price would permanently erase the small ones
    through floating-point precision loss, even after a later message corrected it.
    """
    price = col("price").cast("double")
    power_of_two = F.sign(price) * F.pow(2, rint(log2(F.abs(price))))
    scale = when(price == 0, 0.0).otherwise(power_of_two)
    scaled_price = when(price == scale, 1.0).otherwise(try_divide(price, scale))
    return states.select(
        "department",
        scale.alias("scale"),
        lit(sign).alias("n_reviews"),
        (sign * scaled_price).alias("scaled_price"),
        (sign * col("prediction")).alias("prediction"),
    )


def _aggregate_by_department(bands: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name)
        for name in _MAGNITUDE_BAND_SCHEMA.names
        if name != "scale"
    )
    non_empty_bands = (
        bands.groupBy("department", "scale")
        .agg(*sum_exprs)
        .filter(col("n_reviews") > 0)
    )
    n_priced = F.sum(when(isnotnull("scale"), col("n_reviews")))
    return non_empty_bands.groupBy("department").agg(
        F.sum("n_reviews").alias("n_reviews"),
        (F.sum(col("scale") * col("scaled_price")) / n_priced).alias(
            "avg_discounted_price"
        ),
        (F.sum("prediction") / F.sum("n_reviews")).alias("avg_optimized_price"),
        collect_list(struct(*_MAGNITUDE_BAND_SCHEMA.names)).alias("bands"),
    )


def monitor_anchor_similarity(
    topic: Topic, listings: DataFrame, anchor_id: int, sink: Table, checkpoint: str
) -> StreamJob:
    """Append each valid message's similarity to the anchor.

    The weights and anchor vector are fitted on `listings` on the first run and persisted with
    the checkpoint, so scores stay comparable even if the listings change later.
    """
    scorer_table = Table(sink.spark, f"{checkpoint}/scorer")
    if not scorer_table.exists():
        scorer_table.replace(AnchorScorer.fit(listings, anchor_id).as_table(sink.spark))
    messages = select_valid_messages(
        json_decode(topic.subscribe(checkpoint, "earliest"))
    )
    scored = AnchorScorer.from_table(scorer_table.read()).score(messages)
    return StreamJob(scored.select(*SIMILARITY_SCHEMA.names), checkpoint, sink.append)
