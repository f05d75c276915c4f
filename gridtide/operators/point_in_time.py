"""Point-in-time features for past scoring runs, excluding later readings and revisions."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    col,
    collect_list,
    date_add,
    date_sub,
    get,
    greatest,
    inline,
    lead,
    least,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from gridtide import schemas
from gridtide.functions.dates import (
    as_utc,
    utc_datetime,
    date_literal,
    add_days,
    utc_date,
)
from gridtide.operators import next_day
from gridtide.operators.facts import filter_by_ingestion_time
from gridtide.operators.features import MAX_LOOKBACK_ROWS
from gridtide.operators.next_day import LOOKBACK_DAYS
from gridtide.operators.periods import between
from gridtide.operators.revisions import latest_reading
from gridtide.schemas import PANEL_KEY
from gridtide.session import materialize


def build_point_in_time_histories(
    demand_readings: DataFrame,
    weather_readings: DataFrame,
    last_run: dt.datetime,
    n_runs: int,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Build each series' ``history`` as of each of ``n_runs`` daily runs, keyed by ``run_date``.

    A history is an array of recent fact rows, newest first. The logs are aggregated once, to one
    version per series, day and first run it was visible to. Each run then filters the series' sorted
    versions by validity range, so no sort or shuffle is needed after exploding to one row per run.
    """
    last_run_date = as_utc(last_run).date()
    first_run_date = add_days(last_run_date, 1 - n_runs)
    micros_to_midnight = (
        utc_datetime(add_days(last_run_date, 1)) - as_utc(last_run)
    ) // dt.timedelta(microseconds=1)
    readings = demand_readings.withColumnsRenamed(
        {"respondent": "ba_code", "period": "date"}
    )
    readings = readings.unionByName(weather_readings, allowMissingColumns=True)
    is_weather = col("type").isNull()
    valid_from = greatest(utc_date("seen_at"), date_literal(first_run_date))
    versions = (
        between(
            filter_by_ingestion_time(readings, before=last_run),
            add_days(first_run_date, -lookback_days),
        )
        .withColumn(
            "seen_at", timestamp_micros(unix_micros("ingested_at") + micros_to_midnight)
        )
        .groupBy(*PANEL_KEY, valid_from.alias("since"))
        .agg(
            F.max(~is_weather).alias("in_panel"),
            latest_reading(col("type") == schemas.DEMAND_TYPE).alias("demand"),
            F.max(when(is_weather, struct("ingested_at", "temp_mean_c"))).alias(
                "weather"
            ),
        )
    )
    window = Window.partitionBy("ba_code", "date").orderBy("since")
    valid_to = least(
        date_sub(lead("since").over(window), 1),
        date_add("date", lookback_days),
        date_literal(last_run_date),
    )
    running_max_cols = {
        name: F.max(name).over(window) for name in ("in_panel", "demand", "weather")
    }
    demand = col("demand.value").alias("demand_mwh")
    version = struct("date", "since", "until", demand, "weather.temp_mean_c")
    run_dates = sequence(date_literal(first_run_date), date_literal(last_run_date))

    def get_history_as_of(run_date: Column) -> Column:
        history = F.filter(
            "versions", lambda row: run_date.between(row["since"], row["until"])
        )
        return struct(run_date.alias("run_date"), history.alias("history"))

    return (
        versions.repartition("ba_code")
        .withColumns({**running_max_cols, "until": valid_to})
        .filter("in_panel AND since <= until")
        .groupBy("ba_code")
        .agg(sort_array(collect_list(version), asc=False).alias("versions"))
        .select("ba_code", inline(transform(run_dates, get_history_as_of)))
        .filter(size("history") > 0)
    )


def build_point_in_time_features(histories: DataFrame) -> DataFrame:
    """Build features per run and series for the day after the latest date visible to that run."""
    history = col("history")
    tails = materialize(
        histories.select(
            "ba_code",
            "run_date",
            get(history, 0)["date"].alias("last_date"),
            F.slice(history["demand_mwh"], 1, MAX_LOOKBACK_ROWS).alias("tail"),
            get(array_compact(history["temp_mean_c"]), 0).alias("temp_mean_c"),
        )
    )
    target_dates = tails.groupBy("run_date").agg(
        date_add(F.max("last_date"), 1).alias("next_day")
    )
    target_df = tails.join(broadcast(target_dates), "run_date")
    features_df = next_day.features_after_tails(target_df, col("next_day"))
    return features_df.drop("tail", "last_date", "next_day")
