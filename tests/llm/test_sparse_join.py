import pytest
from pyspark.sql.functions import greatest, lit, nullif

from shelfwright.llm import sparse_join
from tests.llm.corpus import with_clashing_columns
from tests.support import collect_sorted_rows


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(-5000, 5000).toDF("key")
    might_contain = sparse_join.might_contain_key(keys_df)
    assert keys_df.filter(might_contain).count() == 10_000
    assert spark.range(5000, 105_000).toDF("key").filter(might_contain).count() < 200


@pytest.mark.parametrize("n_words, n_keys", [(1, 100), (1000, 100), (1000, 0)])
def test_lookup_result_is_independent_of_filter_size(
    spark, as_if_large, monkeypatch, n_words, n_keys
):
    monkeypatch.setattr(sparse_join, "MAX_FILTER_WORDS", n_words)
    input_df = with_clashing_columns(spark.range(300))
    lookup_df = spark.range(n_keys).selectExpr("id AS key", "-id AS value")
    # Skew the join key: 20% of the rows have key 59, and one row has a null key.
    join_key = nullif(greatest("id", lit(59)), lit(70))
    result_df = sparse_join.sparse_lookup(input_df, join_key, lookup_df, lookup_df)
    assert result_df.columns == [*input_df.columns, "value"]
    values = {n: -n for n in range(n_keys) if n != 70}
    assert collect_sorted_rows(result_df, "id", "value") == [
        (n, values.get(max(n, 59))) for n in range(300)
    ]
