"""End-to-end CLI tests against a small synthetic deployment."""

import json
import shutil
from functools import partial

import pytest

from gridtide import cli
from gridtide.sources.warehouse import Warehouse
from tests.builders import (
    at,
    day,
    entry,
    write_landing_file,
    make_demand_page,
    registry,
    response,
    make_seasonal_readings,
    collect_tuples,
)

LAST_DAY = 100
FIRST_TRAINING_TIME = at(LAST_DAY + 1, 12)
NEXT_MORNING = at(LAST_DAY + 2)
FAST_TRAINING_ARGS = "--max-iterations 2"


def run(spark, folder, command, run_time=NEXT_MORNING):
    arguments = command.format(
        landing=f"--landing {folder}/landing",
        warehouse=f"--warehouse {folder}/warehouse",
        at=folder,
    )
    return cli.main([*arguments.split(), "--run-time", run_time.isoformat()], spark)


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    """Create the base deployment: a landing zone and a warehouse with a promoted model."""
    deployment_dir = tmp_path_factory.mktemp("deployment")
    demand, weather = make_seasonal_readings(LAST_DAY)
    write_landing_file(
        deployment_dir / "landing",
        "balancing_authorities",
        registry("NORTH", "SOUTH").toArrow(),
    )
    write_landing_file(deployment_dir / "landing", "demand_readings", demand)
    write_landing_file(deployment_dir / "landing", "weather_readings", weather)
    write_landing_file(
        deployment_dir / "landing",
        "demand_pages",
        [make_demand_page([entry(LAST_DAY + 1, 1e6)])],
    )
    write_landing_file(
        deployment_dir / "landing", "weather_responses", [response({LAST_DAY + 1: 9})]
    )
    run(spark, deployment_dir, "import-logs {landing} {warehouse}", FIRST_TRAINING_TIME)
    run(
        spark,
        deployment_dir,
        "train {warehouse} " + FAST_TRAINING_ARGS,
        FIRST_TRAINING_TIME,
    )
    return deployment_dir


@pytest.fixture
def gridtide(spark, original, tmp_path):
    """Return a CLI runner bound to a per-test copy of the deployment."""
    shutil.copytree(original, tmp_path, dirs_exist_ok=True)
    return partial(run, spark, tmp_path)


def stop(*_):
    raise InterruptedError


def read_json_lines(folder, pattern):
    text = "".join(
        part_file.read_text() for part_file in sorted(folder.glob(f"{pattern}/*.json"))
    )
    return [json.loads(line) for line in text.splitlines()]


def test_run_day_trains_initial_model_and_predicts_on_rerun(spark, gridtide, tmp_path):
    new_warehouse = Warehouse(spark, f"{tmp_path}/fresh")
    command = "run-day {landing} --warehouse {at}/fresh " + FAST_TRAINING_ARGS
    gridtide("import-logs {landing} --warehouse {at}/fresh")
    for n_predictions in (0, 4):
        gridtide(command)
        assert new_warehouse.prediction_log.read().count() == n_predictions
        assert collect_tuples(new_warehouse.model_runs.read(), "promoted") == [(True,)]


def test_drift_check_is_logged_once_per_run_time(gridtide, warehouse):
    for hour in (11, 11, 12):
        gridtide("check-drift {warehouse} --reference-days 60", at(LAST_DAY, hour))
    assert warehouse.model_monitoring.read().count() == 2 * 17
    gridtide("retrain {warehouse} --force --dry-run")
    assert warehouse.model_runs.read().count() == 1


def test_check_marts_fails_when_demand_is_revised_to_null(gridtide, tmp_path):
    assert gridtide("check-marts {warehouse}") == 0
    write_landing_file(
        tmp_path / "landing", "demand_readings", [(day(5), "NORTH", "D", None, at(200))]
    )
    gridtide(f"refresh-fact {{landing}} {{warehouse}} --since {day(200)}")
    assert gridtide("check-marts {warehouse}") == 1


def test_streams_and_reports_run_from_cli(spark, gridtide, warehouse, tmp_path):
    gridtide("stream features {landing} {warehouse}")
    gridtide("report features.next_day_features {landing} --output {at}/report")
    report_df = spark.read.parquet(f"{tmp_path}/report")
    columns = "ba_code", "date", "demand_lag_28"
    assert collect_tuples(
        warehouse.next_day_features.read(), *columns
    ) == collect_tuples(report_df, *columns)
    assert report_df.count() == 4


def test_dashboard_and_lookups_are_served_from_warehouse(spark, gridtide, tmp_path):
    lookup_requests = [
        (1, at(1), "history", "NORTH", 3),
        (2, at(1), "accuracy", "WEST"),
    ]
    write_landing_file(tmp_path / "landing", "lookup_requests", lookup_requests)
    gridtide("backfill-predictions {warehouse} --backfill-days 2")
    gridtide("build-marts {warehouse}")
    gridtide("publish-dashboard {warehouse} --output {at}/site")
    gridtide("look-up {landing} {warehouse} --output {at}/answers")

    def read_feed(name):
        return read_json_lines(tmp_path, f"site/*/{name}")

    recent_dates = [day(LAST_DAY - offset) for offset in (2, 1, 0)]
    assert [row["ba_name"] for row in read_feed("series")] == ["North", "South"]
    assert [row["date"] for row in read_feed("daily_accuracy")] == [
        str(date) for date in recent_dates[1:]
    ]
    assert [row["n"] for row in read_feed("series_accuracy")] == [2] * 4
    assert (
        len(read_feed("timelines")),
        len(read_feed("model")),
        read_feed("drift"),
    ) == (4 * 90, 1, [])
    for route, request_id, dates in (
        ("history", 1, recent_dates),
        ("accuracy", 2, recent_dates[1:]),
    ):
        responses_df = spark.read.parquet(f"{tmp_path}/answers/{route}")
        assert collect_tuples(responses_df, "request_id", "date") == [
            (request_id, date) for date in dates
        ]


def test_single_series_can_be_queried_without_request_table(
    spark, gridtide, tmp_path, caplog
):
    assert (
        gridtide(
            "look-up --series WEST --history-rows 2 {warehouse} --output {at}/out/a"
        )
        == 0
    )
    assert gridtide("forecast --series WEST {warehouse} --output {at}/out/b") == 0
    assert gridtide("forecast --series west {warehouse} --output {at}/out/c") == 1
    assert "Unknown series 'west'" in caplog.text
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/out/*"), "date", "route", "position"
    ) == [
        (day(LAST_DAY - 1), "history", 0),
        (day(LAST_DAY), "history", 1),
        (day(LAST_DAY + 1), "forecast", 0),
    ]


def test_plan_fetches_backfills_after_long_outage(gridtide, tmp_path):
    gridtide(
        "plan-fetches {landing} {warehouse} --output {at}/requests", at(LAST_DAY + 30)
    )
    start_dates = [
        request["start_date"] for request in read_json_lines(tmp_path, "requests")
    ]
    assert start_dates == [str(day(LAST_DAY + 1))] * 2
