"""MongoDB collections and Elasticsearch indexes, accessed through their Spark connectors.

The connector package must be on the classpath.
"""

from collections.abc import Mapping
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import ArrayType, StructType

from shelfwright.operators.dedup import latest_values
from shelfwright.operators.projection import conform_schema
from shelfwright.schemas import DOCUMENT_SCHEMA, INDEX_SCHEMA, REVIEW_COL
from shelfwright.scratch import scratch_scope, materialize


@dataclass(frozen=True)
class ServiceTable:
    """A keyed document store in an external service, accessed through a Spark data source.

    Services do not track batch labels, so a replayed batch is written again. This is idempotent,
    because an upsert only sets values.
    """

    spark: SparkSession
    source: str
    options: Mapping[str, str]
    schema: StructType
    key: str = REVIEW_COL
    upsert_options: Mapping[str, str] = field(default_factory=dict)
    delete_options: Mapping[str, str] | None = None

    def exists(self) -> bool:
        """Always return True; the service is responsible for reporting an unknown name."""
        return True

    def read(self, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read.format(self.source).options(**self.options)
        return conform_schema(reader.schema(self.schema).load(), schema or self.schema)

    def replace(self, df: DataFrame) -> None:
        # Materialize first: overwrite truncates the target before evaluating `df`, which may read it.
        with scratch_scope():
            self._save(
                materialize(conform_schema(df, self.schema), "replacement"),
                "overwrite",
                {},
            )

    def upsert(
        self, df: DataFrame, sequence: str | None = None, label: str = ""
    ) -> None:
        # Tasks write in parallel, so resolve the order of each key's updates before writing.
        latest_df = latest_values(df, self.key, sequence) if sequence else df
        self._save(
            conform_schema(latest_df, self.schema), "append", self.upsert_options
        )

    def bulk_load(self) -> AbstractContextManager[None]:
        """Return a no-op context manager; the service manages its own compaction."""
        return nullcontext()

    def delete_where(self, condition: Column) -> None:
        if self.delete_options is None:
            self.replace(self.read().filter(~coalesce(condition, lit(False))))
        else:
            self._save(
                self.read().filter(condition).select(self.key),
                "append",
                self.delete_options,
            )

    def _save(self, df: DataFrame, mode: str, options: Mapping[str, str]) -> None:
        df.write.format(self.source).options(**self.options, **options).mode(
            mode
        ).save()


def open_mongo_collection(
    spark: SparkSession, uri: str, database: str, name: str
) -> ServiceTable:
    """Open the MongoDB collection of listings."""
    return ServiceTable(
        spark,
        "mongodb",
        {"connection.uri": uri, "database": database, "collection": name},
        DOCUMENT_SCHEMA,
        upsert_options={
            "operationType": "update",
            "idFieldList": REVIEW_COL,
            "upsertDocument": "true",
            "ignoreNullValues": "true",
        },
    )


def open_elastic_index(
    spark: SparkSession, nodes: str, name: str, **options: str
) -> ServiceTable:
    """Open the Elasticsearch index, which holds one document per review."""
    array_fields = [f.name for f in INDEX_SCHEMA if isinstance(f.dataType, ArrayType)]
    connection_options = {
        "es.nodes": nodes,
        "es.resource": name,
        "es.mapping.id": REVIEW_COL,
        "es.read.field.as.array.include": ",".join(array_fields),
    }
    return ServiceTable(
        spark,
        "es",
        connection_options | options,
        INDEX_SCHEMA,
        upsert_options={"es.write.operation": "upsert"},
        delete_options={"es.write.operation": "delete"},
    )
