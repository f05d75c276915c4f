import random
import statistics

import pytest

from gridtide import schemas
from gridtide.operators import facts, features, next_day, splits, upserts
from gridtide.operators.features import DEMAND_FEATURES
from gridtide.schemas import PANEL_KEY
from tests.builders import PANEL_SCHEMA, at, day, make_df, series, collect_tuples
from tests.comparison import assert_same_rows

WEATHER_PANEL_SCHEMA = {**PANEL_SCHEMA, "temp_mean_c": "double"}


def get_last_feature_row(rows):
    return (
        features.build_features(make_df(PANEL_SCHEMA, rows)).orderBy("date").tail(1)[0]
    )


def test_rolling_features_exclude_current_row():
    row = get_last_feature_row(series([0.1] * 9 + [50_000]))
    assert row["demand_roll_mean_7"] == pytest.approx(0.1)
    assert row["demand_roll_std_7"] == 0


def test_lags_use_row_offsets_across_date_gaps():
    row = get_last_feature_row(series([10, None, 20]) + series([50], first=9))
    assert [row[f"demand_lag_{lag}"] for lag in (1, 2, 3, 7)] == [20, None, 10, None]
    assert row["demand_roll_mean_7"] == 15


def test_rolling_stats_are_numerically_stable_with_large_values_and_outliers():
    rng = random.Random(2)
    values = [rng.choice([None, *[1e12 + rng.random()] * 5]) for _ in range(80)]
    values[20] = -1e18
    rows = (
        features.build_features(make_df(PANEL_SCHEMA, series(values)))
        .orderBy("date")
        .collect()
    )
    for index, row in enumerate(rows):
        for window_size in features.ROLLING_ROWS:
            window_values = [
                value for value in values[:index][-window_size:] if value is not None
            ]
            mean = statistics.mean(window_values) if window_values else None
            stddev = statistics.stdev(window_values) if len(window_values) > 1 else None
            for stat_name, exact in (("mean", mean), ("std", stddev)):
                expected = None if exact is None else pytest.approx(exact, rel=1e-12)
                assert row[f"demand_roll_{stat_name}_{window_size}"] == expected


def test_degree_days_are_null_when_temperature_is_missing():
    weather_df = make_df({"temp_mean_c": "double"}, [(None,), (10,), (18,), (25,)])
    assert collect_tuples(features.with_context_features(weather_df)) == [
        (None, None, None),
        (10, 8, 0),
        (18, 0, 0),
        (25, 0, 7),
    ]


def test_feature_names_match_available_columns_and_exclude_operator_forecast():
    minimal_df = features.build_features(
        make_df({**PANEL_SCHEMA, "demand_forecast_mwh": "double"})
    )
    assert features.feature_names(minimal_df) == [*DEMAND_FEATURES, "ba_code"]
    assert (
        len(
            features.feature_names(
                features.build_features(make_df(schemas.DEMAND_FACT))
            )
        )
        == 19
    )


def test_scoring_and_training_compute_the_same_features():
    rng = random.Random(1)
    histories = {
        f"S{n}": [rng.choice([None, rng.random()]) for _ in range(n)]
        for n in range(1, 40)
    }
    histories["STUCK"] = [0.1] * 30
    history_rows = [
        row for code, values in histories.items() for row in series(values, code)
    ]
    next_day_rows = [
        (day(len(values) + 1), code, -1) for code, values in histories.items()
    ]
    training_df = features.build_features(
        make_df(PANEL_SCHEMA, history_rows + next_day_rows)
    ).filter("demand_mwh = -1")
    scoring_df = next_day.build_next_day_features_per_series(
        make_df(PANEL_SCHEMA, history_rows)
    )
    columns = [*PANEL_KEY, *DEMAND_FEATURES]
    assert_same_rows(scoring_df.select(columns), training_df.select(columns))
    assert scoring_df.filter("ba_code = 'STUCK'").first()["demand_roll_std_28"] == 0


def test_next_day_features_share_target_date_and_forward_fill_temperature():
    rows = [
        (day(13), "NORTH", 1, 20),
        (day(14), "NORTH", 2, None),
        (day(8), "SOUTH", 3, None),
    ]
    features_df = next_day.next_day_features(make_df(WEATHER_PANEL_SCHEMA, rows))
    assert collect_tuples(
        features_df, "ba_code", "date", "demand_lag_1", "temp_mean_c", "is_holiday"
    ) == [
        ("NORTH", day(15), 2, 20, 1),
        ("SOUTH", day(15), 3, None, 1),
    ]


def test_temperature_forward_fill_is_limited_to_sixty_days():
    rows = [
        (day(1), "NORTH", 1, 20),
        (day(61), "NORTH", 1, None),
        (day(62), "NORTH", 1, 5),
    ]
    filled_df = next_day.forward_fill_temperatures(make_df(WEATHER_PANEL_SCHEMA, rows))
    expected = [(day(1), None), (day(61), 20), (day(62), None)]
    assert collect_tuples(filled_df, "date", "carried_temp_c") == expected


def test_split_cutoff_is_computed_before_dropping_incomplete_rows():
    split_df = splits.split_train_validation(
        make_df(PANEL_SCHEMA, series([*range(32), None])), valid_days=3
    )
    assert collect_tuples(split_df, "date", "split") == [
        (day(29), "train"),
        (day(30), "train"),
        (day(31), "valid"),
        (day(32), "valid"),
    ]


def test_validation_rows_do_not_change_category_codes():
    rows = [("train", "b"), ("train", "Z"), ("valid", "a"), ("valid", "b")]
    codes_df = splits.build_category_codes(
        make_df({"split": "string", "ba_code": "string"}, rows)
    )
    assert collect_tuples(codes_df, "category", "code") == [
        ("Z", 0),
        ("a", None),
        ("b", 1),
    ]


def test_upserting_feature_changes_matches_full_rebuild():
    existing_rows = [
        (day(n), code, "D", n, at(200))
        for n in range(1, 150)
        if n != 90
        for code in "AB"
    ]
    new_rows = [
        (day(40), "A", "D", None, at(201)),
        (day(90), "A", "DF", 1, at(201)),
        (day(10), "B", "D", 10, at(201)),
        (day(11), "B", "DF", 1, at(201)),
    ]

    def compute_features(readings):
        panel_df = facts.demand_panel(make_df(schemas.DEMAND_READINGS, readings))
        return features.with_demand_features(panel_df.drop("demand_forecast_mwh"))

    changes_df = features.feature_changes(
        compute_features(existing_rows), make_df(schemas.DEMAND_READINGS, new_rows)
    )
    assert collect_tuples(changes_df, *PANEL_KEY) == [
        (day(n), "A") for n in (*range(40, 69), *range(90, 119))
    ]
    assert_same_rows(
        upserts.merge(compute_features(existing_rows), changes_df, PANEL_KEY),
        compute_features(existing_rows + new_rows),
    )
