"""Incrementally update each series' next-day features as readings arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add
from pyspark.sql.streaming import StreamingQuery

from gridtide.operators import next_day, upserts
from gridtide.operators.facts import versioned_panel
from gridtide.operators.features import MAX_LOOKBACK_ROWS
from gridtide.schemas import PANEL_KEY
from gridtide.session import materialize, run_concurrently
from gridtide.sources.warehouse import Warehouse
from gridtide.streaming.batches import start_foreach_batch


def refresh_next_day_features(
    warehouse: Warehouse, readings: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain one row of lag and rolling features per series.

    The state holds each series' last ``MAX_LOOKBACK_ROWS`` days. Days are never deleted from a
    series, so a day evicted from the lookback window cannot affect the features again, even if it
    is revised. Each batch recomputes only the series it contains and rewrites only their buckets.
    """
    state = warehouse.series_tails

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        incoming = versioned_panel(batch).select(
            *PANEL_KEY,
            "demand_mwh.ingested_at",
            col("demand_mwh.value").alias("demand_mwh")
        )
        updates = materialize(next_day.last_rows(incoming, MAX_LOOKBACK_ROWS))
        series_keys = updates.select("ba_code").distinct()
        existing = state.read_parts_of(series_keys).join(
            series_keys, "ba_code", "left_semi"
        )
        history = upserts.upsert_by_version(
            existing, updates, PANEL_KEY, ["ingested_at", "demand_mwh"]
        )
        history = materialize(next_day.last_rows(history, MAX_LOOKBACK_ROWS))
        features = next_day.demand_features_after(
            next_day.series_tails(history), date_add("last_date", 1)
        )
        run_concurrently(
            warehouse.spark,
            lambda: state.replace_groups(series_keys, history),
            lambda: warehouse.next_day_features.replace_groups(series_keys, features),
        )

    return start_foreach_batch(
        warehouse, "next_day_features", readings, process_batch, interval
    )
