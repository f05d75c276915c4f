"""Test the optimizations that limit shuffles and task size in bulk loads."""

import re

import pytest

from gridtide import schemas, session
from gridtide.jobs import refresh
from gridtide.jobs.bootstrap import import_logs
from gridtide.operators import facts, features, revisions, skew
from gridtide.plans.marts import incremental_fact_refresh
from gridtide.sources.landing import Landing
from gridtide.streaming import marts
from tests.builders import (
    at,
    day,
    make_df,
    write_landing_file,
    make_seasonal_readings,
    collect_tuples,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def landing(spark, tmp_path):
    for name, rows in zip(
        ["demand_readings", "weather_readings"], make_seasonal_readings(5), strict=True
    ):
        write_landing_file(tmp_path, name, rows)
    return Landing(spark, str(tmp_path))


@pytest.fixture
def write_shuffles(spark, monkeypatch, capsys):
    """Record the number of shuffles in the physical plan of each written DataFrame."""
    df_class = type(spark.range(0))
    shuffle_counts = []
    original_write = df_class.write.fget

    def write_with_shuffle_count(df):
        df.explain()
        shuffle_counts.append(len(re.findall(r"\bExchange ", capsys.readouterr().out)))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write_with_shuffle_count))
    return shuffle_counts


def test_log_import_uses_one_shuffle(warehouse, landing, write_shuffles):
    import_logs(warehouse, landing, ["demand_raw"])
    assert write_shuffles == [1]
    current_df = revisions.current_demand(landing.read("demand_readings"))
    assert_same_rows(warehouse.demand_raw.read(), current_df)


def test_only_hot_keys_are_deduplicated_before_shuffle():
    hot_key_rows = [(day(1), "HOT", "D", -n, at(2, 10, n)) for n in range(9)]
    regular_rows = [(day(1), "NORTH", "D", n, at(2 + n)) for n in range(2)]
    readings_df = make_df(schemas.DEMAND_READINGS, hot_key_rows + regular_rows)
    deduplicated_df = skew.deduplicate_hot_keys(
        readings_df, schemas.DEMAND_KEY, revisions.DEMAND_VERSION_COLUMNS, threshold=5
    )
    assert collect_tuples(deduplicated_df) == [hot_key_rows[-1], *regular_rows]


def test_partition_count_scales_with_input_size(spark, landing, monkeypatch):
    isolated_spark = spark.newSession()
    Landing(isolated_spark, landing.folder).read("weather_readings")
    assert isolated_spark.conf.get(session.INITIAL_PARTITIONS_KEY, None) is None
    for n_tasks, expected in [(50, "100"), (300, "600"), (10, "600")]:
        session.scale_partitions(isolated_spark, n_tasks * session.TASK_INPUT_BYTES)
        assert isolated_spark.conf.get(session.INITIAL_PARTITIONS_KEY) == expected
    assert {
        name: isolated_spark.conf.get(name) for name in session.SMALL_TASK_CONF
    } == session.SMALL_TASK_CONF

    monkeypatch.setattr(session, "TASK_INPUT_BYTES", 1)
    Landing(isolated_spark, landing.folder).read("weather_readings")
    assert int(isolated_spark.conf.get(session.INITIAL_PARTITIONS_KEY)) > 600


def test_upsert_uses_one_shuffle_and_preserves_unmatched_rows(
    warehouse, write_shuffles
):
    existing_rows, incoming_rows = (
        [(day(1), code, "D", n, at(n)) for code in ("A", None, "B")] for n in (2, 3)
    )
    warehouse.demand_raw.create(make_df(schemas.DEMAND_READINGS, existing_rows * 2))
    warehouse.demand_raw.upsert_latest(
        make_df(schemas.DEMAND_READINGS, incoming_rows[:2] * 2), ["ingested_at"]
    )
    assert write_shuffles == [1, 1]
    expected_df = make_df(
        schemas.DEMAND_READINGS, incoming_rows[:2] + existing_rows[1:] * 2
    )
    assert_same_rows(warehouse.demand_raw.read(), expected_df)


def test_fact_stream_shuffles_once_per_table(warehouse, landing, write_shuffles):
    log_names = "demand_readings", "weather_readings"
    marts.refresh_fact(warehouse, *map(landing.stream, log_names)).awaitTermination()
    assert sum(write_shuffles) == len(write_shuffles) == 3
    assert_same_rows(
        warehouse.fct_demand.read(), facts.demand_fact(*map(landing.read, log_names))
    )


def test_full_row_merge_uses_one_shuffle_without_broadcast(
    spark, warehouse, write_shuffles
):
    existing_rows, incoming_rows = (
        [(day(1), code, "D", n, at(n)) for code in "AB"] for n in (3, 2)
    )
    warehouse.demand_raw.create(make_df(schemas.DEMAND_READINGS, existing_rows))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        warehouse.demand_raw.merge(make_df(schemas.DEMAND_READINGS, incoming_rows[:1]))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert write_shuffles == [1, 1]
    assert collect_tuples(warehouse.demand_raw.read()) == [
        incoming_rows[0],
        existing_rows[1],
    ]


def test_store_features_adds_no_extra_shuffle(warehouse, landing, write_shuffles):
    readings_df = landing.read("demand_readings")
    refresh.store_features(warehouse, readings_df)
    # One shuffle partitions the readings by day; the other partitions demand by series.
    assert write_shuffles == [2]
    stored_df = warehouse.demand_features.read()
    expected_df = features.with_demand_features(facts.demand_panel(readings_df))
    assert_same_rows(stored_df, expected_df.select(stored_df.columns))


def test_initial_fact_load_shuffles_only_its_two_source_logs(
    spark, landing, write_shuffles
):
    changes_df = incremental_fact_refresh(spark, landing.folder, day(13))
    assert write_shuffles[0] == 2
    assert collect_tuples(changes_df, "date", "action") == [(day(5), "inserted")] * 4
