"""Incrementally refresh the demand fact table and the accuracy marts as readings arrive.

A stream-stream join cannot retract a row when one side is revised. Instead, each batch is upserted
into a table of current readings, and the affected dates are recomputed from that table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gridtide.operators import accuracy, facts
from gridtide.operators.revisions import DEMAND_VERSION_COLUMNS, WEATHER_VERSION_COLUMNS
from gridtide.session import run_concurrently
from gridtide.sources.warehouse import Warehouse
from gridtide.streaming.batches import start_foreach_batch


def refresh_fact(
    warehouse: Warehouse,
    demand: DataFrame,
    weather: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``fct_demand`` from the union of both streams, so the table has a single writer."""
    demand_raw = warehouse.demand_raw
    weather_raw = warehouse.weather_raw

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        is_demand = col("respondent").isNotNull()
        run_concurrently(
            warehouse.spark,
            lambda: demand_raw.upsert_latest(
                batch.filter(is_demand), DEMAND_VERSION_COLUMNS
            ),
            lambda: weather_raw.upsert_latest(
                batch.filter(~is_demand), WEATHER_VERSION_COLUMNS
            ),
        )
        warehouse.fct_demand.derive(
            [demand_raw, weather_raw], facts.fact_from_current, arranged=True
        )

    readings = demand.unionByName(weather, allowMissingColumns=True)
    return start_foreach_batch(warehouse, "fact", readings, process_batch, interval)


def refresh_accuracy(
    warehouse: Warehouse,
    readings: DataFrame,
    predictions: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Evaluate predictions as their actuals arrive, and again after each revision.

    ``predictions`` is read when the stream starts. Actuals are stored even without a matching
    prediction, so restarting with more predictions also evaluates previously ingested dates.
    """
    actuals_table = warehouse.scored_actuals
    predictions_table = warehouse.scored_predictions
    accuracy_table = warehouse.fct_prediction_accuracy

    def compute_errors(predictions_df: DataFrame, actuals_df: DataFrame) -> DataFrame:
        return accuracy.prediction_errors(
            predictions_df, facts.pivot_measures(actuals_df)
        )

    def refresh_marts() -> None:
        accuracy_table.derive(
            [predictions_table, actuals_table], compute_errors, context="stream"
        )
        warehouse.agg_prediction_accuracy_daily.derive(
            [accuracy_table], accuracy.daily_accuracy
        )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        actuals_table.upsert_latest(batch, DEMAND_VERSION_COLUMNS)
        refresh_marts()

    predictions_table.mirror(predictions)
    if actuals_table.exists():
        refresh_marts()
    return start_foreach_batch(warehouse, "accuracy", readings, process_batch, interval)
