"""Versioned Parquet tables with atomic, idempotent writes.

A job cannot overwrite its input files, and an interrupted job must not leave a partial table. Each
write therefore goes to a new folder and is committed by a small manifest in `_versions/`. A write
may carry an idempotency label `writer.number`, e.g. for a micro-batch, and is skipped if that
matches the writer's last commit. Files are deleted only when `remove_superseded` is called.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable
from contextlib import AbstractContextManager
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwright.filesystem import FilePath
from shelfwright.operators.projection import conform_schema, create_literal_df
from shelfwright.operators.sizing import shuffles_sized_for

_DATA_FOLDER_PATTERN = re.compile(r"rows-[0-9a-f]{32}")


class ConcurrentWriteError(OSError):
    """Raised when a write is aborted because another writer committed first."""


class DocumentStore(Protocol):
    """Interface for a collection or index, backed by either files or an external service."""

    key: str

    def exists(self) -> bool: ...

    def read(self, schema: StructType | None = None) -> DataFrame: ...

    def replace(self, df: DataFrame) -> None: ...

    def upsert(
        self, df: DataFrame, sequence: str | None = None, label: str = ""
    ) -> None: ...

    def bulk_load(self) -> AbstractContextManager[None]: ...

    def delete_where(self, condition: Column) -> None: ...


class TableVersion(NamedTuple):
    """Metadata for a table snapshot. `sharding` is managed by `KeyedTable`."""

    number: int
    schema: dict | None
    folders: list[str]
    labels: dict[str, str]
    sharding: dict


class Table:
    """A versioned table without a key. External Parquet files or folders can be opened read-only.

    If `schema` is given, all rows are conformed to it and an unwritten table reads as empty.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.schema = schema
        self._root = FilePath(spark, path)
        self._versions = self._root / "_versions"
        self._newest = TableVersion(-1, None, [], {}, {})
        self._made: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return self.version() is not None or self._is_foreign()

    def version(self) -> int | None:
        """Return the latest version number (zero-based), or None before the first commit."""
        number = self._current().number
        return number if number >= 0 else None

    def has_label(self, label: str) -> bool:
        """Return whether `label` matches its writer's last commit."""
        return label in self._current().labels.values()

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current snapshot, which later writes do not affect. Missing columns are null."""
        version = self._current()
        if version.number < 0 and (self.schema is None or self._is_foreign()):
            reader = (
                self.spark.read
                if self.schema is None
                else self.spark.read.schema(self.schema)
            )
            df = reader.parquet(self._root.path)
        else:
            df = self._rows(version)
        return df if schema is None else conform_schema(df, schema)

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        if not self.has_label(label):
            version, df = self._begin(df, keeps_schema=False)
            self._commit(self._replaced(version, df), label)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append `df`. The cost is independent of the table size."""
        if not self.has_label(label):
            version, df = self._begin(df)
            self._commit(self._appended(version, df), label)

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted folders, which are safe to delete while no job is running."""
        active_folders = self._folders_in_use(self._current())
        names = filter(_DATA_FOLDER_PATTERN.fullmatch, self._root.names())
        return [
            f"{self._root.path}/{name}" for name in names if name not in active_folders
        ]

    def remove_superseded(self) -> None:
        """Delete unused folders written by this instance. Reads of older snapshots may then fail."""
        for name in self._made - self._folders_in_use(self._current()):
            (self._root / name).remove()
            self._made.remove(name)

    def _rows(self, version: TableVersion) -> DataFrame:
        if version.sharding:
            raise ValueError(f"{self._root.path} has a key, and must be opened with it")
        return self._scan(version.folders, self._schema_of(version))

    def _replaced(self, version: TableVersion, df: DataFrame) -> TableVersion:
        return version._replace(folders=[self._write(df)], sharding={})

    def _appended(self, version: TableVersion, df: DataFrame) -> TableVersion:
        return version._replace(folders=[*version.folders, self._write(df)])

    def _folders_in_use(self, version: TableVersion) -> set[str]:
        return {*version.folders, *version.sharding.get("folders", ())}

    def _current(self) -> TableVersion:
        number = self._newest.number
        if number < 0:
            number = max(
                map(int, filter(str.isdigit, self._versions.names())), default=-1
            )
        while (self._versions / str(number + 1)).exists():
            number += 1
        if number > self._newest.number:
            self._newest = TableVersion(
                **json.loads((self._versions / str(number)).read_text())
            )
        return self._newest

    def _is_foreign(self) -> bool:
        names = self._root.names()
        return any(
            not _DATA_FOLDER_PATTERN.fullmatch(name) and name[0] not in "._"
            for name in names
        )

    def _schema_of(self, version: TableVersion) -> StructType:
        return self.schema or StructType.fromJson(version.schema)

    def _scan(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        paths = [f"{self._root.path}/{folder}" for folder in folders]
        if not paths:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _begin(
        self, df: DataFrame, keeps_schema: bool = True
    ) -> tuple[TableVersion, DataFrame]:
        """Return the base version for a write, and `df` conformed to the table schema."""
        version = self._current()
        if version.number < 0 and self._is_foreign():
            raise ValueError(
                f"{self._root.path} holds other files; choose an empty folder"
            )
        if version.number < 0 or not keeps_schema:
            version = version._replace(schema=(self.schema or df.schema).jsonValue())
        return version, conform_schema(df, self._schema_of(version))

    def _write(
        self, df: DataFrame, subfolder: str = "", partition_by: str | None = None
    ) -> str:
        folder = f"rows-{uuid.uuid4().hex}"
        self._made.add(folder)
        with shuffles_sized_for(df):
            df.write.parquet(
                f"{self._root.path}/{folder}/{subfolder}", partitionBy=partition_by
            )
        return folder

    def _commit(self, version: TableVersion, label: str = "") -> None:
        labels = version.labels | ({label.rpartition(".")[0]: label} if label else {})
        version = version._replace(number=version.number + 1, labels=labels)
        try:
            (self._versions / str(version.number)).create_text(
                json.dumps(version._asdict())
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"another job wrote to {self._root.path} meanwhile"
            ) from error
        self._newest = version
