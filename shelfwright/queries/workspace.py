"""Input tables and scratch storage for a query."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from shelfwright.operators.encoding import as_dictionaries
from shelfwright.operators.projection import union_all
from shelfwright.schemas import (
    EXPORT_SCHEMA,
    INDEX_SCHEMA,
    LISTING_SCHEMA,
    MESSAGE_SCHEMA,
    RAW_ID_COLUMNS,
    STORED_SCHEMA,
    indexed,
    record,
)
from shelfwright.scratch import new_scratch_path
from shelfwright.sources.locations import open_collection, open_index
from shelfwright.sources.models import ModelStore
from shelfwright.sources.tables import DocumentStore, Table
from shelfwright.sources.topics import FileTopic

REQUEST_SCHEMA = record(
    request_id=LongType(), product_id_indexed=LongType(), phrase=StringType()
)
RATING_SCHEMA = record(
    rating_id=LongType(),
    user_id_indexed=LongType(),
    product_id_indexed=LongType(),
    stars=IntegerType(),
)


class Workspace:
    """Read-only input tables at `<data_dir>/<name>.parquet`, plus a private scratch directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def input(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self._input_path(name))

    @property
    def export(self) -> DataFrame:
        return self.input("raw_listings", EXPORT_SCHEMA)

    @property
    def collection(self) -> DocumentStore:
        return open_collection(self.spark, self._input_path("stored_listings"))

    @property
    def listings(self) -> DataFrame:
        """The collection, read with the listing schema."""
        return self.collection.read(LISTING_SCHEMA)

    @property
    def stored_documents(self) -> DataFrame:
        """The collection as stored, including the document store's internal key."""
        return self.input("stored_listings", STORED_SCHEMA)

    @property
    def index_documents(self) -> DataFrame:
        return self.input("search_index", INDEX_SCHEMA)

    @property
    def messages(self) -> DataFrame:
        return self.input("listing_messages", MESSAGE_SCHEMA)

    @property
    def requests(self) -> DataFrame:
        return self.input("similarity_requests", REQUEST_SCHEMA)

    @property
    def ratings(self) -> DataFrame:
        return self.input("user_ratings", RATING_SCHEMA)

    @property
    def models(self) -> ModelStore:
        return ModelStore(self.spark, self._input_path("price_model"))

    @property
    def dictionaries(self) -> DataFrame:
        """The union of the three ID dictionaries."""

        def read_dictionary(id_column: str) -> DataFrame:
            schema = record(**{indexed(id_column): LongType(), id_column: StringType()})
            table_name = f"{id_column.removesuffix('_id')}_dictionary"
            return as_dictionaries(self.input(table_name, schema), id_column)

        return union_all(map(read_dictionary, RAW_ID_COLUMNS))

    def path(self, name: str) -> str:
        """Return the path to `name` in the scratch directory."""
        return f"{self._folder}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.path("checkpoint")

    @cached_property
    def topic(self) -> FileTopic:
        """A file-backed topic, initially empty."""
        return FileTopic(self.spark, self.path("topic"))

    def new_table(self, name: str, schema: StructType | None = None) -> Table:
        return Table(self.spark, self.path(name), schema)

    def new_collection(self, documents_df: DataFrame | None = None) -> DocumentStore:
        return _populate_table(
            open_collection(self.spark, self.path("collection")), documents_df
        )

    def new_index(self, documents_df: DataFrame | None = None) -> DocumentStore:
        return _populate_table(open_index(self.spark, self.path("index")), documents_df)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` to a scratch table and read it back."""
        return _populate_table(self.new_table(name, df.schema), df).read()

    @cached_property
    def _folder(self) -> str:
        return new_scratch_path(self.spark, "query")

    def _input_path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"


def _populate_table(table, df: DataFrame | None):
    if df is not None:
        table.replace(df)
    return table
