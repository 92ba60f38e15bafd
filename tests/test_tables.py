import json
import random
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import LongType, StringType

from shelfwright.filesystem import FilePath
from shelfwright.operators.encoding import fit_dictionaries
from shelfwright.plans.index_upkeep import purge_indexes, remap_index_ids
from shelfwright.queries import loading, steps
from shelfwright.queries.workspace import Workspace
from shelfwright.schemas import PRODUCT_COL, REVIEW_COL, record
from shelfwright.sources.shards import KeyedTable
from shelfwright.sources.tables import ConcurrentWriteError, Table
from tests.samples import table
from tests.support import get_physical_plan, collect_sorted_rows

SCHEMA = record(key=LongType(), x=StringType(), y=StringType())


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, "key")


@pytest.fixture
def sharded(spark, tmp_path):
    sharded_table = KeyedTable(spark, str(tmp_path), SCHEMA, "key", n_shards=4)
    sharded_table.replace(
        spark.range(100).selectExpr("id AS key", "'old' AS x", "'old' AS y")
    )
    return sharded_table


@pytest.fixture
def rows(spark):
    return lambda *values: table(spark, list(values), "key long, x string, y string")


def test_new_table_is_empty(keyed):
    assert (keyed.exists(), keyed.version(), collect_sorted_rows(keyed.read())) == (
        False,
        None,
        [],
    )
    assert keyed.read().dtypes == [("key", "bigint"), ("x", "string"), ("y", "string")]


def test_upsert_preserves_existing_values_for_null_or_missing_columns(keyed, rows):
    keyed.replace(rows((1, "a", "b"), (2, "c", "d")))
    snapshot_df = keyed.read()
    keyed.upsert(rows((1, None, ""), (3, None, None)))
    keyed.upsert(rows((2, "e", None)).drop("y"))
    assert collect_sorted_rows(keyed.read()) == [
        (1, "a", ""),
        (2, "e", "d"),
        (3, None, None),
    ]
    assert collect_sorted_rows(
        keyed.read_keys(rows((2, "", ""), (2, "", ""), (9, "", "")))
    ) == [(2, "e", "d")]
    assert collect_sorted_rows(snapshot_df) == [(1, "a", "b"), (2, "c", "d")]


def test_append_with_same_label_is_idempotent(spark, tmp_path, rows):
    for _ in range(2):
        Table(spark, str(tmp_path), SCHEMA).append(rows((1, "a", "b")), "batch-0")
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == [(1, "a", "b")]


def test_failed_write_leaves_table_unchanged(keyed, rows):
    keyed.replace(rows((1, "a", "b")))
    with pytest.raises(PySparkException, match="without key"):
        keyed.upsert(
            rows((2, "c", "d"), (None, "e", "f")).repartition(2), label="second"
        )
    assert collect_sorted_rows(keyed.read()) == [(1, "a", "b")]
    keyed.upsert(rows((2, "c", "d")), label="second")
    assert collect_sorted_rows(keyed.read()) == [(1, "a", "b"), (2, "c", "d")]


def test_write_is_rolled_back_on_concurrent_commit(
    spark, tmp_path, keyed, rows, monkeypatch
):
    original_fn = DataFrameWriter.parquet

    def write_after_concurrent_commit(writer, *args, **kwargs):
        monkeypatch.undo()
        KeyedTable(spark, str(tmp_path), SCHEMA, "key").upsert(rows((1, "rival", None)))
        original_fn(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_concurrent_commit)
    with pytest.raises(ConcurrentWriteError):
        keyed.upsert(rows((2, "late", None)), label="late")
    assert collect_sorted_rows(keyed.read()) == [(1, "rival", None)]
    assert not keyed.has_label("late")


def test_uncommitted_write_is_ignored(spark, tmp_path, keyed, rows):
    keyed.replace(rows((1, "a", "b")))
    (committed_dir,) = tmp_path.glob("rows-*")
    with mock.patch.object(FilePath, "rename", side_effect=OSError("made-up outage")):
        with pytest.raises(OSError, match="made-up outage"):
            keyed.replace(rows((2, "c", "d")), "stopped")
    reopened = KeyedTable(spark, str(tmp_path), SCHEMA, "key")
    assert collect_sorted_rows(reopened.read()) == [(1, "a", "b")]
    assert not reopened.has_label("stopped")
    assert reopened.unused_folders() == [
        str(f) for f in tmp_path.glob("rows-*") if f != committed_dir
    ]


def test_repeated_upserts_are_compacted(keyed, rows, tmp_path, monkeypatch):
    monkeypatch.setattr("shelfwright.sources.shards.MAX_WAITING_FOLDERS", 3)
    rng = random.Random(0)
    expected = {key: (key, f"{rng.random()}", "first") for key in range(2000)}
    keyed.replace(rows(*expected.values()))
    (base_dir,) = tmp_path.glob("rows-*")
    for batch in range(10):
        key, y = rng.randrange(3), rng.choice([None, f"y{batch}"])
        keyed.upsert(rows((key, f"x{batch}", y)), label=f"stream.{batch}")
        expected[key] = (key, f"x{batch}", y or expected[key][2])
    keyed.remove_superseded()
    assert collect_sorted_rows(keyed.read()) == sorted(expected.values())
    assert keyed.has_label("stream.9")
    assert base_dir.exists()
    assert len(list(tmp_path.glob("rows-*"))) <= 4


def test_cleanup_is_explicit_and_only_removes_current_run_dirs(
    spark, keyed, rows, tmp_path
):
    KeyedTable(spark, str(tmp_path), SCHEMA, "key").replace(rows((1, "a", "b")))
    (previous_run_dir,) = tmp_path.glob("rows-*")
    keyed.upsert(rows((2, "c", "d")), label="stream.7")
    snapshot_df = keyed.read()
    for n in range(3):
        keyed.replace(keyed.read(), f"other.{n}")
    assert collect_sorted_rows(snapshot_df) == [(1, "a", "b"), (2, "c", "d")]
    keyed.remove_superseded()
    assert keyed.unused_folders() == [str(previous_run_dir)]
    assert keyed.has_label("stream.7")
    assert collect_sorted_rows(keyed.read()) == [(1, "a", "b"), (2, "c", "d")]


def test_large_upsert_is_merged_on_write(spark, sharded, with_settings):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "100"})
    sharded.upsert(spark.range(50, 150).selectExpr("id AS key", "'new' AS x"))
    assert "Exchange" not in get_physical_plan(sharded.read())
    expected = [
        (n, "new" if n >= 50 else "old", "old" if n < 100 else None) for n in range(150)
    ]
    assert collect_sorted_rows(sharded.read()) == expected


def test_only_affected_shards_are_rewritten(sharded, rows, with_settings):
    def get_shard_files() -> set[str]:
        return {file for file in sharded.read().inputFiles() if "shard=" in file}

    files_before = get_shard_files()
    sharded.upsert(rows(*((n, "new", None) for n in range(40))))
    sharded.delete_where(expr("x = 'new' AND key >= 39"))
    assert len(files_before) == 4 and len(files_before & get_shard_files()) == 3
    expected = [(n, "new" if n < 40 else "old", "old") for n in range(100) if n != 39]
    assert collect_sorted_rows(sharded.read()) == expected

    sharded.replace(sharded.read())
    files_before = get_shard_files()
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sharded.upsert(rows((100, "x", "y")))
    assert len(files_before & get_shard_files()) == 3
    assert collect_sorted_rows(sharded.read()) == [*expected, (100, "x", "y")]


def test_shard_count_grows_with_table_size(
    spark, keyed, rows, as_if_large, monkeypatch
):
    monkeypatch.setattr("shelfwright.sources.shards.SHARD_BYTES", 20_000)
    keyed.upsert(rows((-1, "a", "b")))
    keyed.upsert(spark.range(3000).selectExpr("id AS key", "sha(string(id)) AS x"))
    matched_df = keyed.read_keys(rows((-1, None, None)))
    assert (
        collect_sorted_rows(matched_df) == [(-1, "a", "b")]
        and keyed.read().count() == 3001
    )
    assert 4 * len(matched_df.inputFiles()) < len(keyed.read().inputFiles())


def test_multi_shard_merge_shuffles_once(
    spark, keyed, rows, with_settings, monkeypatch, written_plans
):
    monkeypatch.setattr("shelfwright.sources.shards.SHARD_BYTES", 50_000)
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keyed.replace(rows((7, "old", "old")))
    keyed.upsert(spark.range(3000).selectExpr("id AS key", "sha(string(id)) AS x"))
    assert written_plans[-1].count(") Exchange") == 1
    n_shards = keyed.read_shards().select("shard").distinct().count()
    assert 1 < n_shards <= len(keyed.read().inputFiles()) < n_shards + 8
    assert keyed.read().count() == 3000 and collect_sorted_rows(
        keyed.lookup(7), "y"
    ) == [("old",)]


def test_upsert_into_truncated_table_shuffles_and_writes_once(
    spark, keyed, rows, with_settings, monkeypatch, written_plans
):
    monkeypatch.setattr("shelfwright.sources.shards.SHARD_BYTES", 600)
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keyed.replace(rows((7, "old", "old")))
    keyed.delete_where(lit(True))
    written_plans.clear()
    keyed.upsert(
        spark.range(200).selectExpr("id % 100 AS key", "string(id) AS x", "id"), "id"
    )
    assert [plan.count(") Exchange") for plan in written_plans] == [1]
    assert collect_sorted_rows(keyed.read()) == [
        (n, str(n + 100), None) for n in range(100)
    ]


def test_interrupted_bulk_load_is_readable_and_merged_by_next_load(
    keyed, rows, as_if_large
):
    keyed.replace(rows((1, "a", "b")))
    with pytest.raises(OSError, match="made-up outage"), keyed.bulk_load():
        keyed.upsert(rows((1, "c", None), (2, "d", "e")))
        keyed.upsert(rows((2, None, "f")))
        raise OSError("made-up outage")
    assert collect_sorted_rows(keyed.read()) == [(1, "c", "b"), (2, "d", "f")]
    with keyed.bulk_load():
        assert "Exchange" in get_physical_plan(keyed.read())
    assert "Exchange" not in get_physical_plan(keyed.read())
    assert collect_sorted_rows(keyed.read()) == [(1, "c", "b"), (2, "d", "f")]


def test_large_write_uses_more_shuffle_partitions(
    spark, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr("shelfwright.operators.sizing.PARTITION_BYTES", 400)
    grouped = spark.range(1000).groupBy((col("id") % 50).alias("key"))
    Table(spark, str(tmp_path)).replace(grouped.count())
    assert ", 20), ENSURE_REQUIREMENTS" in written_plans[-1]
    assert ", 8), ENSURE_REQUIREMENTS" in get_physical_plan(grouped.count())


def test_reads_shard_metadata_without_hash_function(spark, tmp_path, sharded):
    manifest = json.loads((tmp_path / "_versions/0").read_text())
    manifest["sharding"] = {
        "key": "key",
        "fixed": None,
        "folders": manifest["sharding"]["folders"],
    }
    (tmp_path / "_versions/1").write_text(json.dumps(manifest | {"number": 1}))
    reopened = KeyedTable(spark, str(tmp_path), SCHEMA, "key")
    assert all(reopened.lookup(key).count() == 1 for key in range(4))


def test_remap_index_ids_is_idempotent(spark, sample_tables):
    workspace = Workspace(spark, sample_tables)
    index = workspace.new_index(workspace.index_documents)
    new_dictionaries = fit_dictionaries(workspace.export)
    remap_index_ids(index, workspace.dictionaries, new_dictionaries)
    remapped_rows = collect_sorted_rows(index.read())
    index.upsert(index.read(), label="consumer.0")
    remap_index_ids(workspace.new_index(), workspace.dictionaries, new_dictionaries)
    assert remapped_rows and collect_sorted_rows(index.read()) == remapped_rows


def test_small_upsert_does_not_shuffle_large_table(spark, keyed, rows, with_settings):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    keyed.replace(
        spark.range(5000).selectExpr("id AS key", "sha(string(id)) AS x", "'old' AS y")
    )
    keyed.upsert(rows((7, "new", None), (-1, None, "new")))
    assert "BroadcastHashJoin LeftAnti" in get_physical_plan(keyed.read())
    assert keyed.read().count() == 5001
    assert collect_sorted_rows(keyed.read().filter("'new' IN (x, y)")) == [
        (-1, None, "new"),
        (7, "new", "old"),
    ]


def test_plain_parquet_directory_is_read_only(spark, tmp_path, rows):
    rows((1, "a", "b")).write.parquet(str(tmp_path / "plain"))
    parquet_table = Table(spark, str(tmp_path / "plain"), SCHEMA)
    with pytest.raises(ValueError, match="other files"):
        parquet_table.replace(rows())
    assert collect_sorted_rows(parquet_table.read()) == [(1, "a", "b")]


def test_keyed_and_unkeyed_table_mismatch_raises(spark, tmp_path, sharded, rows):
    with pytest.raises(ValueError, match="has a key"):
        Table(spark, str(tmp_path)).read()
    Table(spark, str(tmp_path / "plain")).append(rows((1, "a", "b")))
    with pytest.raises(ValueError, match="without a key"):
        KeyedTable(spark, str(tmp_path / "plain"), SCHEMA, "key")


def test_purge_reports_each_index_and_leaves_it_usable(spark, tmp_path, rows):
    populated_index, missing_index = (
        KeyedTable(spark, str(tmp_path / n), None, "key") for n in ("a", "b")
    )
    populated_index.replace(rows((1, None, None), (2, "c", "d")))
    failure, success = purge_indexes(
        {"absent": missing_index, "filled": populated_index}
    )
    assert failure.error and not missing_index.exists()
    assert success == ("filled", 2, None)
    assert purge_indexes({"filled": populated_index}) == [("filled", 0, None)]
    populated_index.upsert(rows((3, "e", "f")).drop("y"))
    assert collect_sorted_rows(populated_index.read()) == [(3, "e", None)]


def test_lookup_reads_single_shard_using_stored_layout(spark, tmp_path, sharded):
    (target_shard,) = [
        row.shard for row in sharded.read_shards().filter("key = 42").collect()
    ]
    for file in Path(tmp_path).glob(f"*/shard=[!{target_shard}]/*.parquet"):
        file.write_bytes(b"made-up damage")
    misconfigured_table = KeyedTable(spark, str(tmp_path), None, "x", n_shards=7)
    assert collect_sorted_rows(misconfigured_table.lookup(42)) == [(42, "old", "old")]


def test_increasing_keys_are_distributed_evenly_across_shards(
    spark, sample_tables, empty_tables
):
    workspace = Workspace(spark, sample_tables)
    sharded_df = loading.hash_sharded_write(spark, sample_tables)
    id_cols = "object_id", REVIEW_COL, PRODUCT_COL
    assert collect_sorted_rows(sharded_df, *id_cols) == collect_sorted_rows(
        workspace.stored_documents, *id_cols
    )
    shard_sizes = dict(sharded_df.groupBy("shard").count().collect())
    mean_size = sum(shard_sizes.values()) / 16
    assert all(
        mean_size / 2 <= shard_sizes[shard] <= 2 * mean_size for shard in range(16)
    )

    counts_df = steps.hash_partitioned_write(spark, sample_tables)
    assert (
        counts_df.agg(F.sum("n_documents")).first()[0]
        == workspace.index_documents.count()
    )
    assert loading.hash_sharded_write(spark, empty_tables).collect() == []
