"""Column names and schemas shared across jobs."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRODUCT_COL = "product_id_indexed"
USER_COL = "user_id_indexed"
REVIEW_COL = "review_id_indexed"
DESCRIPTION_COL = "about_product"

RAW_ID_COLUMNS = ("product_id", "user_id", "review_id")
LINK_COLUMNS = ("img_link", "product_link")
DECIMAL_COLUMNS = ("discounted_price", "actual_price", "discount_percentage", "rating")
NUMERIC_COLUMNS = (*DECIMAL_COLUMNS, "rating_count")

# Price model features, ordered by the feature index used in the tree nodes.
PRICE_FEATURES = ("actual_price", "rating", "rating_count", "discount_percentage")


def record(*fields: StructField, **field_types: DataType) -> StructType:
    """Build a schema from `fields`, followed by one nullable field per keyword argument."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in field_types.items())]
    )


def indexed(id_column: str) -> str:
    """Return the name of the integer-encoded column for a raw ID column."""
    return f"{id_column}_indexed"


# The columns of a shop export, in file order.
EXPORT_COLUMNS = (
    "product_id",
    "product_name",
    "category",
    "discounted_price",
    "actual_price",
    "discount_percentage",
    "rating",
    "rating_count",
    "about_product",
    "user_id",
    "user_name",
    "review_id",
    "review_title",
    "review_content",
    "img_link",
    "product_link",
)
EXPORT_SCHEMA = record(**dict.fromkeys(EXPORT_COLUMNS, StringType()))

# An export row is valid only if all of these columns have a value.
REQUIRED_COLUMNS = tuple(name for name in EXPORT_COLUMNS if name not in LINK_COLUMNS)

# Typed listing schema shared by the collection, the topic payloads and the search index.
LISTING_SCHEMA = record(
    product_name=StringType(),
    discounted_price=FloatType(),
    actual_price=FloatType(),
    discount_percentage=FloatType(),
    rating=FloatType(),
    rating_count=IntegerType(),
    about_product=StringType(),
    user_name=StringType(),
    review_title=StringType(),
    review_content=StringType(),
    img_link=StringType(),
    product_link=StringType(),
    product_id_indexed=LongType(),
    user_id_indexed=LongType(),
    review_id_indexed=LongType(),
    category_list=ArrayType(StringType()),
)
LISTING_COLUMNS = tuple(LISTING_SCHEMA.names)

# Schema that the load job writes to the collection: a listing without the link columns.
DOCUMENT_SCHEMA = record(
    *(field for field in LISTING_SCHEMA if field.name not in LINK_COLUMNS)
)
DOCUMENT_COLUMNS = tuple(DOCUMENT_SCHEMA.names)

# Stored documents include the store's internal key, which is the shard key in a sharded collection.
STORE_KEY = "object_id"
STORED_SCHEMA = record(*DOCUMENT_SCHEMA, object_id=StringType())

INDEX_SCHEMA = record(*LISTING_SCHEMA, optimized_price=FloatType())

MESSAGE_SCHEMA = record(
    msg_offset=LongType(),
    sent_at=TimestampType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)

# Consumed messages also include the partition number. Offsets are ordered only within a partition.
PARTITION_COL = "msg_partition"
RECEIVED_SCHEMA = record(*MESSAGE_SCHEMA, msg_partition=IntegerType())

# All ID dictionaries share one table so that they are updated together.
DICTIONARY_SCHEMA = record(
    id_column=StringType(), raw_id=StringType(), id_index=LongType()
)

# A regression forest, one row per node. A leaf's child pointers reference the leaf itself.
FOREST_SCHEMA = record(
    node_id=LongType(),
    tree_no=IntegerType(),
    is_root=BooleanType(),
    is_leaf=BooleanType(),
    feature_no=IntegerType(),
    threshold=DoubleType(),
    left_node=LongType(),
    right_node=LongType(),
    node_price=DoubleType(),
    feature_order=ArrayType(StringType()),
)
