import pytest
from pyspark.sql.functions import spark_partition_id

from gridtide.operators import revisions, skew
from gridtide.plans.definitions import load_query
from gridtide.sources.landing import Landing
from tests.builders import collect_tuples
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture
def requests(spark):
    """Build skewed requests: a third have key 0, and a third have the unmatched key 99."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN 99 ELSE id % 20 END AS key"
    return spark.range(900).selectExpr("id AS request_id", key_expr)


def test_find_hot_keys_returns_only_keys_above_threshold(requests):
    assert collect_tuples(skew.find_hot_keys(requests, ["key"], 50), "key") == [
        (0,),
        (99,),
    ]
    assert skew.find_hot_keys(requests, ["key"], 500) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_with_hot_keys_matches_regular_join(spark, requests, how):
    lookup_df = spark.range(15).selectExpr("id AS key", "id * 2 AS answer")
    joined_df = skew.lookup_join(requests, lookup_df, ["key"], how, threshold=50)
    assert collect_tuples(joined_df) == collect_tuples(
        requests.join(lookup_df, "key", how)
    )


def test_lookup_join_includes_hot_keys_beyond_broadcast_limit(
    spark, requests, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 3)
    lookup_df = spark.range(100).selectExpr("id AS key")
    assert skew.lookup_join(requests, lookup_df, ["key"], threshold=1).count() == 900


def test_fan_out_join_distributes_hot_key_across_partitions(spark, requests):
    lookup_df = spark.range(60).selectExpr("id % 15 AS key", "id AS answer")
    joined_df = skew.fan_out_join(requests, lookup_df, "key", threshold=20)
    assert collect_tuples(joined_df) == collect_tuples(requests.join(lookup_df, "key"))
    hot_key_partitions_df = (
        joined_df.select("key", spark_partition_id()).distinct().filter("key = 0")
    )
    assert hot_key_partitions_df.count() > 3


def test_hot_keys_are_detected_from_sample(spark):
    skewed_df = spark.range(300_000).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    assert collect_tuples(skew.find_hot_keys(skewed_df, ["key"], 20_000)) == [
        (0, pytest.approx(100_000, rel=0.2))
    ]


def test_revision_profile_with_hot_and_regular_keys_matches_reference_sql(
    spark, data_dir
):
    readings_df = Landing(spark, data_dir).read("demand_readings")
    profile_df = revisions.revision_profile(readings_df, hot_key_rows=2)
    assert_same_rows(profile_df, run_sql(load_query("revision_profile"), data_dir))
