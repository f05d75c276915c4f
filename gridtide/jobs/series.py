"""Single-series lookups that do not need a request table."""

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from gridtide import schemas
from gridtide.models.demand_model import DemandModel
from gridtide.operators import accuracy, lookups, next_day
from gridtide.operators.accuracy import PREDICTED
from gridtide.schemas import PANEL_KEY

log = logging.getLogger(__name__)

RESPONSE_SCHEMA = {
    "route": "string",
    "position": "int",
    "ba_code": "string",
    "date": "date",
    "demand_mwh": "double",
    "logged_demand_mwh": "double",
    "complete": "boolean",
    PREDICTED: "double",
}


def look_up_series(
    fact: DataFrame,
    predictions: DataFrame,
    code: str,
    today: dt.date,
    model_path: str | None = None,
    n_rows: int = lookups.HISTORY_ROWS,
) -> DataFrame:
    """Return a series' last ``n_rows`` days, its recent predictions with actuals, and its forecast.

    Rows are tagged with a ``route`` and numbered by date within it. The forecast is for the day
    after the series' latest date and is omitted without ``model_path``. ``code`` is applied as a
    literal filter, so it is pushed down to the scans. A code that is not in the fact table logs a
    warning and returns an empty DataFrame.
    """
    fact, predictions = (
        df.filter(col("ba_code") == code) for df in (fact, predictions)
    )
    if fact.isEmpty():
        log.warning("Unknown series %r", code)
        return schemas.create_empty_df(fact.sparkSession, RESPONSE_SCHEMA)

    # Pre-aggregate duplicate predictions into counts so the window processes each value only once.
    recent_predictions = accuracy.filter_recent(predictions, today).withColumnRenamed(
        PREDICTED, "logged_demand_mwh"
    )
    results_by_route = {
        lookups.HISTORY_ROUTE: next_day.last_rows(fact, n_rows),
        lookups.ACCURACY_ROUTE: recent_predictions.groupBy(*recent_predictions.columns)
        .count()
        .join(fact, PANEL_KEY),
    }
    if model_path:
        model = DemandModel.load(fact.sparkSession, model_path)
        results_by_route[lookups.FORECAST_ROUTE] = model.score(
            next_day.build_next_day_features_per_series(fact)
        )
    responses = (
        schemas.conform_to_schema(
            df.withColumn("route", lit(route)), {**RESPONSE_SCHEMA, "count": "bigint"}
        )
        for route, df in results_by_route.items()
    )
    running_count = F.sum("count").over(
        Window.partitionBy("route").orderBy("date", "logged_demand_mwh")
    )
    numbered = (
        reduce(DataFrame.union, responses)
        .fillna({"count": 1})
        .withColumn("so_far", running_count)
        .withColumn("position", expr("explode(sequence(so_far - count, so_far - 1))"))
    )
    return schemas.conform_to_schema(numbered, RESPONSE_SCHEMA)
