"""Stream readings or landed pages into the raw demand table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridtide.operators import facets, revisions
from gridtide.operators.revisions import DEMAND_VERSION_COLUMNS
from gridtide.session import materialize, run_concurrently
from gridtide.sources import demand_feed
from gridtide.sources.warehouse import Warehouse
from gridtide.streaming.batches import start_foreach_batch


def upsert_revisions(
    warehouse: Warehouse,
    readings: DataFrame,
    window_days: int = revisions.REVISION_WINDOW_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert on-time readings and append late-arriving ones to ``late_readings`` for backfill."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_on_time = revisions.is_within_revision_window(window_days)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.demand_raw.upsert_latest(
                batch.filter(is_on_time), DEMAND_VERSION_COLUMNS
            ),
            lambda: warehouse.late_readings.append_batch(
                batch.filter(~is_on_time), batch_id
            ),
        )

    return start_foreach_batch(
        warehouse, "revisions", readings, process_batch, interval
    )


def ingest_pages(
    warehouse: Warehouse,
    pages: DataFrame,
    registry: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Parse landed pages, upsert entries passing the facet filters and quarantine invalid pages."""

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        parsed = materialize(batch)
        latest = facets.latest_kept_readings(demand_feed.entries(parsed), registry)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.demand_raw.upsert_latest(
                materialize(latest), DEMAND_VERSION_COLUMNS
            ),
            lambda: warehouse.quarantine.append_new(
                demand_feed.build_quarantine_rows(parsed)
            ),
        )

    return start_foreach_batch(
        warehouse, "pages", demand_feed.parse_pages(pages), process_batch, interval
    )
