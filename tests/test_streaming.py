"""Streaming output matches the batch result regardless of input splits, order or restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from gridtide import schemas
from gridtide.operators.revisions import is_within_revision_window
from gridtide.plans.definitions import load_query
from gridtide.sources.landing import Landing
from gridtide.streaming import features, ingest, marts
from tests.builders import at, day, make_df, write_landing_file, collect_tuples
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture
def given(spark, data_dir):
    return Landing(spark, data_dir)


@pytest.fixture
def expected(data_dir):
    return lambda name: run_sql(load_query(name), data_dir)


@pytest.fixture
def replay(spark, data_dir, tmp_path, monkeypatch):
    """Stream tables in two random halves; the second fails once between write and commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError

        return original_foreach_batch(writer, process_and_fail)

    def run(start_query, *table_names):
        landing_dir = tmp_path / "landing"
        landing = Landing(spark, str(landing_dir))

        def write_half(half):
            for name in table_names:
                table = pq.read_table(f"{data_dir}/{name}.parquet")
                shuffled_indices = np.random.default_rng(0).permutation(len(table))
                write_landing_file(
                    landing_dir, name, table.take(shuffled_indices[half::2])
                )

        def run_to_completion():
            start_query(*map(landing.stream, table_names)).awaitTermination()

        write_half(0)
        run_to_completion()
        write_half(1)
        with monkeypatch.context() as patch:
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                run_to_completion()
        run_to_completion()

    return run


def test_upsert_revisions_matches_batch(warehouse, replay, expected, given):
    replay(
        lambda readings: ingest.upsert_revisions(warehouse, readings), "demand_readings"
    )
    assert_same_rows(warehouse.demand_raw.read(), expected("stream_revision_upsert"))
    late_df = given.read("demand_readings").filter(~is_within_revision_window())
    assert_same_rows(warehouse.late_readings.read(), late_df)


def test_ingest_pages_matches_batch(warehouse, replay, expected, given):
    registry_df = given.read("balancing_authorities")
    replay(
        lambda pages: ingest.ingest_pages(warehouse, pages, registry_df), "demand_pages"
    )
    assert_same_rows(warehouse.demand_raw.read(), expected("stream_page_ingest"))
    n_rejected = expected("payload_rejects")["feed"].to_pylist().count("demand")
    assert warehouse.quarantine.read().count() == n_rejected


def test_refresh_fact_matches_batch(warehouse, replay, expected):
    table_names = "demand_readings", "weather_readings"
    replay(lambda *streams: marts.refresh_fact(warehouse, *streams), *table_names)
    assert_same_rows(warehouse.fct_demand.read(), expected("demand_fact"))


def test_refresh_accuracy_matches_batch(warehouse, replay, expected, given):
    predictions = given.predictions()
    replay(
        lambda stream: marts.refresh_accuracy(warehouse, stream, predictions),
        "demand_readings",
    )
    assert_same_rows(
        warehouse.fct_prediction_accuracy.read(), expected("prediction_accuracy")
    )
    assert_same_rows(
        warehouse.agg_prediction_accuracy_daily.read(), expected("daily_accuracy")
    )


def test_accuracy_restart_with_new_predictions_scores_earlier_readings(
    spark, warehouse, tmp_path
):
    def refresh_metrics(reading_days, predicted_days):
        write_landing_file(
            tmp_path,
            "demand_readings",
            [(day(n), "NORTH", "D", 10 + n, at(9)) for n in reading_days],
        )
        predictions = make_df(
            schemas.PREDICTIONS, [(day(n), "NORTH", 10) for n in predicted_days]
        )
        stream = Landing(spark, str(tmp_path)).stream("demand_readings")
        marts.refresh_accuracy(warehouse, stream, predictions).awaitTermination()
        return collect_tuples(
            warehouse.agg_prediction_accuracy_daily.read(), "mae", "n_predictions"
        )

    assert refresh_metrics([1, 2], [1]) == [(1, 1)]
    assert refresh_metrics([3], [1, 2, 3]) == [(1, 1), (2, 1), (3, 1)]
    assert refresh_metrics([], [1, 1, 2, 3]) == [(1, 2), (2, 1), (3, 1)]


def test_refresh_next_day_features_matches_batch(warehouse, replay, expected):
    replay(
        lambda stream: features.refresh_next_day_features(warehouse, stream),
        "demand_readings",
    )
    assert_same_rows(
        warehouse.next_day_features.read(), expected("stream_next_day_features")
    )
    state_counts_df = warehouse.series_tails.read().groupBy("ba_code").count()
    assert state_counts_df.filter("count > 28").isEmpty()
