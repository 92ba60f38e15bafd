"""Queries that load exports into the collection and maintain its id dictionaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit

from shelfwright.operators import encoding
from shelfwright.operators.cleaning import parse_fields, stage_counts
from shelfwright.operators.dedup import deduplicate_by_key
from shelfwright.operators.projection import filter_equals
from shelfwright.plans import ingest
from shelfwright.queries.workspace import Workspace
from shelfwright.schemas import (
    DICTIONARY_SCHEMA,
    DOCUMENT_COLUMNS,
    NUMERIC_COLUMNS,
    PRODUCT_COL,
    RAW_ID_COLUMNS,
    REVIEW_COL,
    STORE_KEY,
    USER_COL,
    indexed,
)
from shelfwright.sources import exports
from shelfwright.sources.locations import open_collection


def ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a populated collection with the cleaned, deduplicated and encoded export."""
    workspace = Workspace(spark, data_dir)
    collection = workspace.new_collection(workspace.stored_documents)
    ingest.load_export(
        workspace.export,
        collection,
        workspace.new_table("dictionaries", DICTIONARY_SCHEMA),
    )
    return collection.read()


def ingest_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the collection from CSV files."""
    workspace = Workspace(spark, data_dir)
    collection = workspace.new_collection()
    dictionary_table = workspace.new_table("dictionaries", DICTIONARY_SCHEMA)
    ingest.load_csv_export(_prepare_csv_folder(workspace), collection, dictionary_table)
    return collection.read()


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export into the collection with stable ids and report each review's merge action."""
    workspace = Workspace(spark, data_dir)
    collection = workspace.new_collection(workspace.stored_documents)
    dictionary_table = workspace.new_table("dictionaries", DICTIONARY_SCHEMA)
    dictionary_table.replace(workspace.dictionaries)
    existing_keys_df = collection.read().select(
        REVIEW_COL, lit("replaced").alias("_if_stored")
    )
    _, written_df = ingest.merge_export(workspace.export, collection, dictionary_table)
    # Reviews with ids above the previous maximum are new, so keep their text columns out of the join.
    (max_existing_id,) = existing_keys_df.agg(F.max(REVIEW_COL)).first()
    is_above_max = isnotnull(REVIEW_COL) & (
        lit(True) if max_existing_id is None else col(REVIEW_COL) > max_existing_id
    )
    actions_df = (
        written_df.filter(~is_above_max)
        .join(existing_keys_df, REVIEW_COL, "left")
        .select(REVIEW_COL, coalesce("_if_stored", lit("inserted")).alias("action"))
    )
    merged_df = collection.read()
    above_max_df = merged_df.filter(is_above_max).withColumn("action", lit("inserted"))
    labeled_df = (
        merged_df.filter(~is_above_max)
        .join(actions_df, REVIEW_COL, "left")
        .unionByName(above_max_df)
    )
    return labeled_df.select(
        *DOCUMENT_COLUMNS, coalesce("action", lit("kept")).alias("action")
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files into a landing table as strings, keeping readable fields of malformed records."""
    workspace = Workspace(spark, data_dir)
    landing_table = workspace.new_table("landed")
    ingest.land_csv(_prepare_csv_folder(workspace), landing_table)
    return landing_table.read()


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load multiline CSV files into a landing table with schema inference and describe each column."""
    workspace = Workspace(spark, data_dir)
    lines_df = workspace.input("listing_csv_lines")
    landing_table = workspace.new_table("landed")
    if lines_df.isEmpty():
        return ingest.describe_columns(lines_df).limit(0)
    exports.unpack_csv_files(lines_df, workspace.path("exports"))
    ingest.land_csv(
        workspace.path("exports"), landing_table, infer_types=True, multi_line=True
    )
    return ingest.describe_columns(landing_table.read())


def parse_listing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric fields and category path of every export row into typed columns."""
    parsed_df = parse_fields(Workspace(spark, data_dir).export)
    return parsed_df.select(
        "review_id", "product_id", *NUMERIC_COLUMNS, "category_list"
    )


def ingest_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export's raw, complete and deduplicated rows without loading it."""
    return stage_counts(Workspace(spark, data_dir).export)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the export rows that a load drops, each with its rejection reason."""
    workspace = Workspace(spark, data_dir)
    quarantined_df = workspace.store(
        "quarantine", ingest.rejected_rows(workspace.export)
    )
    return quarantined_df.select(*RAW_ID_COLUMNS, "reason", "bad_columns")


def dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw export, returning one intact row and the row count for each review id."""
    with_review_id_df = Workspace(spark, data_dir).export.filter(isnotnull("review_id"))
    return deduplicate_by_key(with_review_id_df, ["review_id"], count_as="n_copies")


def listing_lookup(spark: SparkSession, data_dir: str, **values: object) -> DataFrame:
    """Return the documents matching the given field values, defaulting to product 0 and user 0."""
    return filter_equals(
        Workspace(spark, data_dir).listings, **(values or {PRODUCT_COL: 0, USER_COL: 0})
    )


def hash_sharded_write(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Write the collection hash-sharded by its store key and return each row's shard."""
    workspace = Workspace(spark, data_dir)
    collection = open_collection(spark, workspace.path(f"collection?shards={n_shards}"))
    collection.replace(workspace.stored_documents)
    return collection.read_shards().select(STORE_KEY, REVIEW_COL, PRODUCT_COL, "shard")


def ingest_sharded_collection(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Load the export into a populated collection, using its existing shard layout."""
    workspace = Workspace(spark, data_dir)
    collection_dir = workspace.path("collection")
    open_collection(spark, f"{collection_dir}?shards={n_shards}").replace(
        workspace.stored_documents
    )
    collection = open_collection(spark, collection_dir)
    ingest.load_export(
        workspace.export,
        collection,
        workspace.new_table("dictionaries", DICTIONARY_SCHEMA),
    )
    return collection.read_shards()


def id_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store frequency-ordered id dictionaries for the raw export."""
    workspace = Workspace(spark, data_dir)
    return workspace.store("dictionaries", encoding.fit_dictionaries(workspace.export))


def encode_known_ids(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Encode the export with the stored dictionaries. If `strict`, an unseen id is an error."""
    workspace = Workspace(spark, data_dir)
    encoded_df = encoding.encode_ids(
        workspace.export.select(*RAW_ID_COLUMNS), workspace.dictionaries, strict=strict
    )
    n_unseen = sum(
        (isnotnull(name) & isnull(indexed(name))).cast("int") for name in RAW_ID_COLUMNS
    )
    return encoded_df.select(
        *RAW_ID_COLUMNS, *map(indexed, RAW_ID_COLUMNS), n_unseen.alias("n_unseen")
    )


def extend_id_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend and store the dictionaries, indexing the export's new ids after the existing ones."""
    workspace = Workspace(spark, data_dir)
    existing_entries_df = workspace.dictionaries
    new_entries_df = encoding.build_new_entries(
        workspace.export, existing_entries_df
    ).withColumn("is_new", lit(True))
    return workspace.store(
        "dictionaries",
        existing_entries_df.withColumn("is_new", lit(False)).unionByName(
            new_entries_df
        ),
    )


def _prepare_csv_folder(workspace: Workspace) -> str:
    csv_dir = workspace.path("exports")
    exports.unpack_csv_lines(workspace.input("listing_csv_lines"), csv_dir)
    return csv_dir
