import datetime as dt

import pytest

from gridtide import schemas
from gridtide.operators import accuracy, baselines, lookups
from tests.builders import PANEL_SCHEMA, at, day, make_df, series, collect_tuples


def make_matched_actuals(actuals, predictions):
    return accuracy.join_actuals(
        make_df(schemas.PREDICTIONS, predictions), make_df(PANEL_SCHEMA, actuals)
    )


def test_zero_actual_is_included_in_overall_mape_but_not_daily_mape():
    matched_df = make_matched_actuals(
        series([0]) + series([100], "SOUTH"), series([5]) + series([90], "SOUTH")
    )
    assert accuracy.overall_scores(matched_df).first()["mape"] == pytest.approx(2.55)
    daily_df = accuracy.daily_accuracy(accuracy.row_errors(matched_df))
    assert collect_tuples(daily_df, "n_predictions", "mae", "mape") == [(2, 7.5, 0.1)]


def test_only_pooled_mape_is_weighted_by_series_length():
    actuals = series([100] * 4) + series([100], "SOUTH")
    predictions = series([90, 90, 110, None]) + series([50], "SOUTH")
    scores = accuracy.overall_scores(make_matched_actuals(actuals, predictions)).first()
    assert tuple(scores) == pytest.approx((0.2, 0.3, 700**0.5, 4, 2))


def test_scores_return_one_row_of_null_metrics_without_matches():
    assert collect_tuples(
        accuracy.overall_scores(make_matched_actuals(series([1]), []))
    ) == [(None, None, None, 0, 0)]
    assert collect_tuples(
        accuracy.operator_scores(make_df(PANEL_SCHEMA, series([1])))
    ) == [(None, None, 0)]


def test_join_actuals_matches_sentinel_dates():
    rows = [(date, "NORTH", 1) for date in (dt.date.min, day(1), dt.date.max)]
    assert (
        collect_tuples(
            make_matched_actuals(rows, rows), "date", "ba_code", "demand_mwh"
        )
        == rows
    )


def test_coverage_distinguishes_missing_from_duplicate_predictions():
    predictions = series([1], first=2) * 3 + series([None], "SOUTH", first=2)
    panel_df = make_df(PANEL_SCHEMA, series([1, None, 3]))
    coverage_df = accuracy.coverage(make_df(schemas.PREDICTIONS, predictions), panel_df)
    assert collect_tuples(coverage_df) == [(day(2), 1, 0, 1, 2), (day(3), 0, 1, 0, 0)]


def test_naive_forecast_starts_after_last_date_of_each_series():
    panel_df = make_df(PANEL_SCHEMA, series([1, 2, 3]) + series([4, None], "SOUTH"))
    assert collect_tuples(baselines.naive_forecast(panel_df, 1)) == [
        (day(3), "SOUTH", 1, None),
        (day(4), "NORTH", 1, 3),
    ]
    assert baselines.naive_forecast(panel_df, 0).isEmpty()


@pytest.mark.parametrize(
    ("history", "expected"),
    [([3, 4], [3, 4, 3]), ([9, 1, None, 3, 4, 5, 6, 7], [1, None, 3, 4, 5, 6, 7, 1])],
)
def test_seasonal_naive_forecast_repeats_last_season(history, expected):
    forecast_df = baselines.seasonal_naive_forecast(
        make_df(PANEL_SCHEMA, series(history)), len(expected)
    )
    assert collect_tuples(forecast_df, "step", "demand_mwh") == list(
        enumerate(expected, start=1)
    )


def test_backtests_report_every_method_even_without_data():
    panel_df = make_df({**PANEL_SCHEMA, "demand_forecast_mwh": "double"})
    assert (
        collect_tuples(baselines.holdout_scores(panel_df), "n", "mape")
        == [(0, None)] * 3
    )
    assert (
        collect_tuples(baselines.rolling_origin_scores(panel_df), "n", "mape")
        == [(0, None)] * 14
    )


def test_history_lookup_respects_requested_row_limit():
    request_params = [
        ("NORTH", 2),
        ("NORTH", None),
        ("NORTH", 500),
        ("NORTH", 0),
        ("north", 2),
    ]
    requests = [
        (request_id, at(1), "history", *params)
        for request_id, params in enumerate(request_params)
    ]
    history_df = lookups.look_up_history(
        make_df(schemas.LOOKUP_REQUESTS, requests),
        make_df(PANEL_SCHEMA, series(range(100))),
    )
    assert collect_tuples(history_df.groupBy("request_id").min("demand_mwh")) == [
        (0, 98),
        (1, 10),
        (2, 0),
    ]


def test_timeline_ends_with_next_day_forecast():
    predictions = series([7, 8, 9], first=2) + series([6], first=2)
    timeline_df = lookups.forecast_timeline(
        make_df(PANEL_SCHEMA, series([1, 2])),
        make_df(schemas.PREDICTIONS, predictions),
        today=day(3),
    )
    assert collect_tuples(timeline_df.drop("ba_code")) == [
        (day(1), 1, False, None),
        (day(2), 2, False, 7),
        (day(3), 8, True, None),
    ]
