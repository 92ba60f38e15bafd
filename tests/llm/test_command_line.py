import pytest
from pyspark.errors import AnalysisException

from shelfwright.llm.__main__ import main
from tests.llm.corpus import write_corpus
from tests.support import collect_sorted_rows


def test_writes_output_and_fails_if_it_already_exists(spark, tmp_path, with_settings):
    with_settings({"spark.sql.session.timeZone": "UTC"})
    data_dir = write_corpus(tmp_path, ["one two", "ONE  two", "something else"], [], [])
    output_path = str(tmp_path / "groups")
    argv = ["near_duplicate_components", "--data", data_dir, "--output", output_path]
    main(argv)
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv)
    assert collect_sorted_rows(
        spark.read.parquet(output_path), "doc_id", "component_id"
    ) == [(0, 0), (1, 0), (2, 2)]


def test_rejects_unknown_query_name(capsys):
    with pytest.raises(SystemExit):
        main(["read_table", "--data", "anywhere"])
    assert "token_digests" in capsys.readouterr().err
