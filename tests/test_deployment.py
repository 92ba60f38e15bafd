"""Tests for the library's assumptions about the cluster environment."""

import io
import pickle
from unittest import mock

from pyspark import cloudpickle
from pyspark.sql.functions import spark_partition_id

from shelfwright.operators.sizing import repartition_for_parallelism
from shelfwright.queries import catalogue, loading, pricing, similarity
from shelfwright.queries.workspace import Workspace
from shelfwright.scratch import get_scratch_root
from tests.support import collect_sorted_rows


def test_repartitions_only_medium_sized_inputs(spark, sample_tables, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    messages_df = Workspace(spark, sample_tables).messages
    assert repartition_for_parallelism(messages_df, "msg_offset") is messages_df

    monkeypatch.setattr("shelfwright.operators.sizing.MIN_SPREAD_BYTES", 0)
    repartitioned_df = repartition_for_parallelism(messages_df, "msg_offset")
    assert repartitioned_df.select(spark_partition_id()).distinct().count() == 4
    assert collect_sorted_rows(repartitioned_df) == collect_sorted_rows(messages_df)

    monkeypatch.setattr("shelfwright.operators.sizing.MAX_SPREAD_BYTES_PER_CORE", 1)
    assert repartition_for_parallelism(messages_df, "msg_offset") is messages_df


def test_udfs_deserialize_without_package_on_executors(
    spark, awkward_tables, monkeypatch
):
    payloads, original_dumps = [], cloudpickle.dumps

    def recording_dumps(*args, **kwargs) -> bytes:
        payloads.append(original_dumps(*args, **kwargs))
        return payloads[-1]

    monkeypatch.setattr(cloudpickle, "dumps", recording_dumps)
    udf_queries = (
        loading.csv_scan,
        pricing.price_score_batch,
        similarity.similar_products_batch,
        catalogue.product_variant_groups,
    )
    for query in udf_queries:
        query(spark, awkward_tables)

    class RestrictedUnpickler(pickle.Unpickler):
        def find_class(self, module: str, name: str):
            assert not module.startswith("shelfwright")
            return super().find_class(module, name)

    assert len(payloads) >= len(udf_queries)
    for payload in payloads:
        RestrictedUnpickler(io.BytesIO(payload)).load()


def test_local_session_creates_and_reuses_temp_scratch_root(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    context = mock.Mock(master="local[2]", **{"getCheckpointDir.return_value": None})
    context.setCheckpointDir = lambda path: context.getCheckpointDir.configure_mock(
        return_value=path
    )
    session = mock.Mock(sparkContext=context, **{"conf.get.return_value": None})
    assert (
        get_scratch_root(session)
        == get_scratch_root(session)
        == str(*tmp_path.iterdir())
    )
