"""Score feature records from a stream of requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridtide.models.demand_model import DemandModel
from gridtide.models.forecasts import score_instances
from gridtide.session import materialize, run_concurrently
from gridtide.sources import scoring_feed
from gridtide.sources.warehouse import Warehouse
from gridtide.streaming.batches import start_foreach_batch


def score_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    model_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Log one prediction per instance to ``scored_instances`` and quarantine malformed requests."""
    model = DemandModel.load(warehouse.spark, model_path)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(batch)
        scored = score_instances(model, parsed)
        rejected = scoring_feed.get_rejected_requests(parsed)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.scored_instances.append_batch(scored, batch_id),
            lambda: warehouse.rejected_scoring_requests.append_new(rejected),
        )

    parsed_requests = scoring_feed.parse_requests(requests)
    return start_foreach_batch(
        warehouse, "scoring", parsed_requests, process_batch, interval
    )
