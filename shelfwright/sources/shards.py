"""Tables sharded by key hash, used for the collection, the index and streaming state."""

import math
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, raise_error
from pyspark.sql.types import LongType, StructType

from shelfwright.operators.dedup import latest_values
from shelfwright.operators.projection import conform_schema, create_literal_df
from shelfwright.operators.sizing import fits_broadcast, input_bytes, shuffles_sized_for
from shelfwright.schemas import record
from shelfwright.sources.tables import Table, TableVersion

# Reduces a DataFrame to one row per key, given the key column and the ordering column.
MergeFunction = Callable[[DataFrame, str, str], DataFrame]

# Target input bytes per shard for a full table write, unless the shard count is fixed.
SHARD_BYTES = 2**27
MAX_SHARDS = 2**14
# Pending update folders are compacted into one when their count exceeds this limit.
MAX_WAITING_FOLDERS = 16
# SQL hash functions that assign keys to shards. Auto-sized tables use Spark's shuffle hash, so
# merged rows are already co-located by shard. With fixed shards, a key's shard never changes.
SHUFFLE_HASH, FIXED_HASH = "hash", "xxhash64"


class KeyedTable(Table):
    """A table with one row per key, stored in shards that are read and rewritten independently.

    The key and shard count are persisted and apply whenever the table is reopened. Small upserts
    are stored as pending updates and merged on read while their keys fit in a broadcast, so reads
    never shuffle a large table. Beyond that size, they are compacted into the affected shards.
    `merge_fn` combines the rows for a key. By default, a null in an update keeps the stored value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None,
        key: str,
        merge_fn: MergeFunction = latest_values,
        n_shards: int | None = None,
    ):
        super().__init__(spark, path, schema)
        if n_shards is not None and not 0 < n_shards <= MAX_SHARDS:
            raise ValueError(f"the number of shards must be from 1 to {MAX_SHARDS}")
        version = self._current()
        if version.folders and not version.sharding:
            raise ValueError(f"{path} holds a table without a key")
        self.key = version.sharding.get("key", key)
        self._fixed_shards = version.sharding.get("fixed") or n_shards
        self._merge = merge_fn
        self._is_bulk_loading = False
        if self.key != key:
            self.schema = StructType.fromJson(version.schema)

    def upsert(
        self, df: DataFrame, sequence: str | None = None, label: str = ""
    ) -> None:
        """Insert new keys and update existing ones. Duplicate keys require a `sequence` column."""
        if self.has_label(label):
            return
        if self.schema is not None:
            df = conform_schema(df, self.schema, also=[sequence] if sequence else [])
        non_null_key = coalesce(
            self.key, raise_error(f"cannot upsert a row without {self.key}")
        )
        df = df.withColumn(self.key, non_null_key)
        version, df = self._begin(
            self._merge(df, self.key, sequence) if sequence else df
        )
        self._commit(self._appended(version, df, is_merged=bool(sequence)), label)

    @contextmanager
    def bulk_load(self) -> Iterator[None]:
        """Defer compaction so shards are rewritten once on exit instead of after each large upsert.

        Each upsert is still visible immediately. After a failure, the next bulk load compacts the
        pending updates.
        """
        self._is_bulk_loading = True
        try:
            yield
        finally:
            self._is_bulk_loading = False
        if self._has_many_updates(version := self._current()):
            self._commit(self._with_updates_merged(version))

    def delete_where(self, condition: Column) -> None:
        """Delete rows where `condition` is true, rewriting only the affected shards."""
        version, df = self._begin(self.read())
        if shards := self._shards_of(df.filter(condition), version):
            remaining_df = self._rows(version, shards).filter(
                ~coalesce(condition, lit(False))
            )
            version = self._rewritten(version, remaining_df, shards)
            if self._base(version, None).isEmpty():
                # Clear the shard folder list so the next upsert can skip the merge.
                empty_layout = {"folders": [None] * len(_shard_folders(version))}
                version = version._replace(sharding=version.sharding | empty_layout)
            self._commit(version)

    def read_keys(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `lookup_df`, scanning only their shards."""
        version = self._current()
        keys_df = lookup_df.select(self.key).distinct()
        shards = self._shards_of(keys_df, version)
        stored_df = self._base(version, shards).unionByName(
            self._updates(version, shards)
        )
        return self._merged(stored_df.join(keys_df, self.key, "semi"), version)

    def lookup(self, value: object) -> DataFrame:
        """Return the row whose key equals `value`, if any, scanning only its shard."""
        version = self._current()
        key_df = create_literal_df(
            self.spark, [(value,)], record(self._schema_of(version)[self.key])
        )
        return self._rows(version, self._shards_of(key_df, version)).filter(
            col(self.key) == value
        )

    def read_shards(self) -> DataFrame:
        """Return all rows with their shard number in a `shard` column."""
        version = self._current()
        return self._rows(version).withColumn("shard", expr(self._shard(version)))

    def _shard(self, version: TableVersion) -> str:
        hash_fn = version.sharding.get("hash", FIXED_HASH)
        return f"int(pmod({hash_fn}(`{self.key}`), {len(_shard_folders(version))}))"

    def _shards_of(self, df: DataFrame, version: TableVersion) -> list[int]:
        if len(_shard_folders(version)) == 1:
            return [0]
        keys_df = conform_schema(df, record(self._schema_of(version)[self.key]))
        return [
            shard
            for (shard,) in keys_df.selectExpr(self._shard(version))
            .distinct()
            .collect()
        ]

    def _is_in(self, version: TableVersion, shards: Collection[int]) -> Column:
        shards_sql = ", ".join(map(str, [-1, *shards]))
        return expr(f"{self._shard(version)} IN ({shards_sql})")

    def _base(self, version: TableVersion, shards: Collection[int] | None) -> DataFrame:
        folders = _shard_folders(version)
        selected_shards = range(len(folders)) if shards is None else shards
        paths = [
            f"{folders[shard]}/shard={shard}"
            for shard in selected_shards
            if folders[shard]
        ]
        return self._scan(paths, self._schema_of(version)).withColumn(
            "_version", lit(-1)
        )

    def _updates(
        self, version: TableVersion, shards: Collection[int] | None = None
    ) -> DataFrame:
        schema = record(*self._schema_of(version), _version=LongType())
        updates_df = self._scan(version.folders, schema)
        return (
            updates_df
            if shards is None
            else updates_df.filter(self._is_in(version, shards))
        )

    def _merged(self, df: DataFrame, version: TableVersion) -> DataFrame:
        return self._merge(df, self.key, "_version").select(
            *self._schema_of(version).names
        )

    def _rows(
        self, version: TableVersion, shards: Collection[int] | None = None
    ) -> DataFrame:
        base_df = self._base(version, shards)
        if not version.folders:
            return base_df.drop("_version")
        updates_df = self._updates(version, shards)
        keys_df = updates_df.select(self.key)
        if fits_broadcast(base_df) or not fits_broadcast(keys_df):
            return self._merged(base_df.union(updates_df), version)
        matched_df, unmatched_df = (
            base_df.join(keys_df, self.key, how) for how in ("semi", "anti")
        )
        merged_df = self._merged(matched_df.unionByName(updates_df), version)
        return merged_df.unionByName(unmatched_df.drop("_version"))

    def _replaced(
        self, version: TableVersion, df: DataFrame, is_merged: bool = False
    ) -> TableVersion:
        n_auto_shards = min(
            max(math.ceil(input_bytes(df) / SHARD_BYTES), 1), MAX_SHARDS
        )
        layout = {
            "key": self.key,
            "fixed": self._fixed_shards,
            "hash": FIXED_HASH if self._fixed_shards else SHUFFLE_HASH,
            "folders": [None] * (self._fixed_shards or n_auto_shards),
        }
        folders = self._write_shards(version._replace(sharding=layout), df, is_merged)
        return version._replace(folders=[], sharding=layout | {"folders": folders})

    def _appended(
        self, version: TableVersion, df: DataFrame, is_merged: bool = False
    ) -> TableVersion:
        if not any([*_shard_folders(version), *version.folders]):
            return self._replaced(version, df, is_merged)
        version_col = lit(version.number + 1).cast("long")
        version = super()._appended(version, df.withColumn("_version", version_col))
        if self._has_many_updates(version):
            return (
                version if self._is_bulk_loading else self._with_updates_merged(version)
            )
        if len(version.folders) > MAX_WAITING_FOLDERS:
            merged_df = self._merged(self._updates(version), version).withColumn(
                "_version", version_col
            )
            return version._replace(folders=[self._write(merged_df)])
        return version

    def _has_many_updates(self, version: TableVersion) -> bool:
        return bool(version.folders) and not fits_broadcast(
            self._updates(version).select(self.key)
        )

    def _with_updates_merged(self, version: TableVersion) -> TableVersion:
        shards = self._shards_of(self._updates(version), version)
        merged_df = self._rows(version, shards)
        return self._rewritten(
            version._replace(folders=[]), merged_df, shards, is_merged=True
        )

    def _rewritten(
        self,
        version: TableVersion,
        df: DataFrame,
        shards: Collection[int],
        is_merged: bool = False,
    ) -> TableVersion:
        """Write `df` as the full contents of `shards` and return the uncommitted version."""
        folders = list(_shard_folders(version))
        if len(shards) == len(folders):
            return self._replaced(version, df, is_merged)
        new_folders = self._write_shards(version, df, is_merged)
        for shard in shards:
            folders[shard] = new_folders[shard]
        remaining_updates_df = self._updates(version).filter(
            ~self._is_in(version, shards)
        )
        pending_folders = [self._write(remaining_updates_df)] if version.folders else []
        return version._replace(
            folders=pending_folders, sharding=version.sharding | {"folders": folders}
        )

    def _write_shards(
        self, version: TableVersion, df: DataFrame, is_merged: bool
    ) -> list[str | None]:
        """Write `df` by shard and return each shard's new folder, or None if it received no rows.

        Large shards are written by multiple tasks. The output of a merge by key needs no second
        shuffle if each of its partitions falls within a single shard.
        """
        n_shards = len(_shard_folders(version))
        if n_shards == 1:
            return [self._write(df, "shard=0")]
        sharded_df = df.withColumn("shard", expr(self._shard(version)))
        is_hash_partitioned = is_merged and version.sharding.get("hash") == SHUFFLE_HASH
        with shuffles_sized_for(df, multiple_of=n_shards) as n_partitions:
            if not is_hash_partitioned or n_partitions % n_shards:
                sharded_df = sharded_df.hint("rebalance", "shard")
            folder = self._write(sharded_df, partition_by="shard")
        written_names = set((self._root / folder).names())
        return [
            folder if f"shard={shard}" in written_names else None
            for shard in range(n_shards)
        ]


def _shard_folders(version: TableVersion) -> list[str | None]:
    return version.sharding.get("folders", [None])
