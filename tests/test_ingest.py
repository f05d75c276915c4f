"""Tests for warehouse ingestion. All payloads are synthetic, some deliberately malformed."""

import csv
import json
from pathlib import Path

import pytest

from gridtide import schemas
from gridtide.jobs import dashboard, refresh, seeds
from gridtide.operators import facts, features
from gridtide.sources import text_files
from tests.builders import (
    PANEL_SCHEMA,
    at,
    day,
    entry,
    make_df,
    registry,
    collect_tuples,
)
from tests.comparison import assert_same_rows


def files(warehouse, pattern="**/*"):
    return set(Path(warehouse.root).glob(pattern))


def test_feature_refresh_handles_gaps_longer_than_default_lookback(warehouse):
    days_by_series = {
        "STEADY": range(1, 300),
        "GAPPED": [*range(1, 40), 280],
        "SPARSE": range(1, 300, 9),
    }
    readings = [
        (day(n), code, "D", n, at(300))
        for code, days in days_by_series.items()
        for n in days
    ]
    readings += [(day(290), code, "D", 0, at(310)) for code in (*days_by_series, "NEW")]
    readings_df = make_df(schemas.DEMAND_READINGS, readings)
    refresh.store_features(
        warehouse, facts.filter_by_ingestion_time(readings_df, before=at(310))
    )
    refresh.refresh_features(warehouse, readings_df, since=at(310))
    stored_df = warehouse.demand_features.read()
    rebuilt_df = features.with_demand_features(facts.demand_panel(readings_df))
    assert_same_rows(stored_df, rebuilt_df.select(stored_df.columns))


@pytest.mark.parametrize(
    "code,is_split", [('a "b", c', True), ("a\nb", False), ("a\rb", False)]
)
def test_csv_file_is_splittable_unless_it_has_multiline_fields(
    spark, tmp_path, code, is_split
):
    rows = [(day(n), code, n) for n in range(30_000)]
    text_files.write_csv(make_df(PANEL_SCHEMA, rows).coalesce(1), str(tmp_path / "csv"))
    loaded_df = text_files.read_csv(spark, str(tmp_path / "csv"), PANEL_SCHEMA)
    assert (loaded_df.rdd.getNumPartitions() > 1, collect_tuples(loaded_df)) == (
        is_split,
        rows,
    )


def test_incremental_fact_refresh_matches_full_rebuild(warehouse):
    initial_time, refresh_time = at(50), at(60)
    demand = [(day(n), "NORTH", "D", n, initial_time) for n in (1, 2, 3, 4)]
    demand += [
        (day(1), "NORTH", "D", 1, refresh_time),
        (day(2), "NORTH", "DF", 9, refresh_time),
    ]
    demand += [
        (day(4), "NORTH", "D", None, refresh_time),
        (day(40), "NORTH", "NG", 1, refresh_time),
    ]
    weather = [
        (day(n), "NORTH", 9, 1, 5, ingested_at)
        for n, ingested_at in (
            (3, refresh_time),
            (40, initial_time),
            (41, refresh_time),
        )
    ]
    readings_dfs = make_df(schemas.DEMAND_READINGS, demand), make_df(
        schemas.WEATHER_READINGS, weather
    )
    warehouse.fct_demand.create(
        facts.demand_fact(
            *(
                facts.filter_by_ingestion_time(df, before=refresh_time)
                for df in readings_dfs
            )
        )
    )

    assert collect_tuples(
        refresh.refresh_fact(warehouse, *readings_dfs, since=refresh_time),
        "date",
        "action",
    ) == [
        *((day(day_number), "updated") for day_number in (2, 3, 4)),
        (day(40), "inserted"),
    ]
    assert refresh.refresh_fact(warehouse, *readings_dfs, since=refresh_time).isEmpty()
    assert_same_rows(warehouse.fct_demand.read(), facts.demand_fact(*readings_dfs))


def test_accuracy_feed_exports_scored_days_in_date_order(tmp_path):
    accuracy_rows = [
        (day(3), 1, 2, 0.1, 2),
        (day(2), 1, 2, None, 2),
        (day(1), 1, 2, 1 / 3, 2),
    ]
    dashboard.export_accuracy_feed(
        make_df(schemas.DAILY_ACCURACY, accuracy_rows), str(tmp_path / "feed")
    )
    text = "".join(
        part_file.read_text() for part_file in sorted(tmp_path.glob("feed/*.json"))
    )
    points = [json.loads(line) for line in text.splitlines()]
    assert [(p["date"], p["mape"]) for p in points] == [
        ("2024-01-01", 1 / 3),
        ("2024-01-03", 0.1),
    ]
