import json

import pytest

from shelfwright.cli import WATCH_REQUIRED_ARGS, main
from shelfwright.queries.indexing_sql import FULL_REFRESH_SQL
from shelfwright.queries.workspace import Workspace
from shelfwright.sources.exports import unpack_csv_lines
from shelfwright.sources.locations import open_index
from shelfwright.sources.tables import Table
from shelfwright.sources.topics import FileTopic
from shelfwright.streaming.intake import review_table
from shelfwright.streaming.monitors import health_table
from tests.support import assert_same_table, run_sql


@pytest.fixture
def run(spark, tmp_path, awkward_tables, capsys):
    """Return a CLI runner that expands `@` to a temp directory and `%` to the input tables directory."""

    def run_command(command: str, status: int = 0) -> str:
        args = (
            arg.replace("@", str(tmp_path)).replace("%", awkward_tables)
            for arg in command.split()
        )
        assert main(list(args)) == status
        return capsys.readouterr().out

    return run_command


def test_pipeline_end_to_end(spark, run, tmp_path, awkward_tables):
    expected = run_sql(FULL_REFRESH_SQL, awkward_tables)
    index = open_index(spark, str(tmp_path / "index"))
    load_args = "--source %/raw_listings.parquet --format parquet --collection @/c --dictionaries @/d"
    pricing_args = "--model %/price_model.parquet --index @/index"

    def assert_index_matches_expected() -> None:
        assert_same_table(
            index.read().select(*expected.column_names).toArrow(), expected
        )

    assert json.loads(run(f"load {load_args}"))["n_unique"] == expected.num_rows
    run("publish --collection @/c --topic @/topic")
    run(
        f"consume --topic @/topic {pricing_args} --checkpoint @/checkpoint --rejects @/bad --pin-model"
    )
    assert_index_matches_expected()

    run("delete --index @/index --where review_id_indexed>2")
    assert index.read().count() == 3
    run(f"backfill --collection @/c {pricing_args}")
    run(f"rescore {pricing_args}")
    assert_index_matches_expected()

    assert json.loads(run("purge @/index"))["n_deleted"] == expected.num_rows
    run(f"refresh {load_args} --topic @/topic {pricing_args} --checkpoint @/checkpoint")
    assert_index_matches_expected()

    assert json.loads(run(f"merge {load_args}"))["n_unique"] == expected.num_rows
    assert "similarity" in run("similar --collection @/c --anchor 0 --size 3")
    assert json.loads(run("train --collection @/c --model @/models"))["test_mae"] >= 0


@pytest.mark.parametrize("what", WATCH_REQUIRED_ARGS)
def test_each_watcher_writes_target_table(spark, run, tmp_path, awkward_tables, what):
    workspace = Workspace(spark, awkward_tables)
    FileTopic(spark, str(tmp_path / "topic")).deliver(workspace.messages)
    unpack_csv_lines(workspace.input("listing_csv_lines"), str(tmp_path / "exports"))
    command = f"watch {what} --target @/table --checkpoint @/checkpoint"
    run(command, status=1)
    input_args = "--model %/price_model.parquet --collection %/stored_listings.parquet"
    run(f"{command} --topic @/topic --folder @/exports {input_args}")
    skips_backlog = what == "messages"
    open_table = {"exports": review_table, "health": health_table}.get(what, Table)
    assert open_table(spark, str(tmp_path / "table")).read().isEmpty() == skips_backlog


def test_files_are_landed_with_inferred_types(run, tmp_path):
    (tmp_path / "a.csv").write_text('count,note\n7,"two\nlines"\n')
    output = run("land --folder @/a.csv --target @/landed --infer-types --multi-line")
    count_profile, note_profile = map(json.loads, output.splitlines())
    assert (count_profile["inferred_type"], note_profile["n_multiline"]) == ("int", 1)


def test_runs_query_by_name(spark, run, tmp_path):
    run("query idf_weights --data % --output @/weights")
    assert spark.read.parquet(str(tmp_path / "weights")).count() == 20


def test_nonexistent_path_fails_without_creating_files(run, tmp_path):
    run("publish --collection @/mistyped --topic @/topic", status=1)
    assert json.loads(run("purge @/mistyped", status=1))["error"]
    assert not list(tmp_path.iterdir())
