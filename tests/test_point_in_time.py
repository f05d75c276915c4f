from gridtide import schemas
from gridtide.operators import point_in_time
from tests.builders import at, day, make_df, collect_tuples


def test_point_in_time_histories_have_one_row_per_run_and_series():
    on_time_readings = [(day(n), "NORTH", "D", n, at(n + 1)) for n in (1, 2, 3)]
    null_revision = (day(1), "NORTH", "D", None, at(4))
    demand_df = make_df(schemas.DEMAND_READINGS, [*on_time_readings, null_revision])
    weather_df = make_df(schemas.WEATHER_READINGS, [(day(1), "NORTH", 9, 5, 7, at(3))])
    histories_df = point_in_time.build_point_in_time_histories(
        demand_df, weather_df, at(4, 11), n_runs=4
    )
    assert histories_df.count() == 3
    features_df = point_in_time.build_point_in_time_features(histories_df)
    assert collect_tuples(
        features_df, "run_date", "demand_lag_1", "demand_roll_mean_7", "temp_mean_c"
    ) == [
        (day(2), 1, 1, None),
        (day(3), 2, 1.5, 7),
        (day(4), 3, 2.5, 7),
    ]
