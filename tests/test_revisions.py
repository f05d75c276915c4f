import pytest

from gridtide import schemas
from gridtide.operators import facts, quality, revisions
from tests.builders import PANEL_SCHEMA, at, day, make_df, series, collect_tuples


def log(*versions, kind="D"):
    """Build a readings DataFrame for a single key from (value, ingested_at) pairs."""
    return make_df(
        schemas.DEMAND_READINGS,
        [(day(1), "NORTH", kind, *version) for version in versions],
    )


def test_later_null_overwrites_previous_value():
    assert collect_tuples(
        facts.demand_panel(log((5, at(2)), (None, at(3)))), "demand_mwh"
    ) == [(None,)]


def test_ingestion_time_ties_resolve_to_max_value():
    readings_df = log((99, at(2)), (None, at(3)), (-7, at(3)), (-2, at(3)))
    assert collect_tuples(
        revisions.current_demand(readings_df), "value", "ingested_at"
    ) == [(-2, at(3))]
    conflicts_df = revisions.find_key_conflicts(readings_df)
    assert collect_tuples(conflicts_df, "n_rows", "n_values", "min_value") == [
        (3, 3, -7)
    ]


def test_day_with_only_non_demand_types_has_null_panel_measures():
    readings_df = log((5, at(2)), kind="NG")
    assert collect_tuples(facts.demand_panel(readings_df)) == [
        (day(1), "NORTH", None, None)
    ]
    assert facts.measured_demand(readings_df).isEmpty()


def test_weather_panel_takes_all_columns_from_latest_version():
    rows = [(day(1), "NORTH", 9, 1, 5, at(2)), (day(1), "NORTH", None, 2, None, at(3))]
    latest_df = facts.weather_panel(make_df(schemas.WEATHER_READINGS, rows))
    assert collect_tuples(latest_df, *schemas.TEMPERATURES) == [(None, 2, None)]


@pytest.mark.parametrize("hot_key_rows", [100, 2], ids=["ordinary key", "hot key"])
def test_revisions_are_detected_within_and_across_days(hot_key_rows):
    readings_df = log(
        *[(10, at(2, 1)), (13, at(2, 5)), (13, at(2, 23))],
        *[(20, at(4, 1)), (None, at(4, 2))],
        (None, at(5)),
    )
    assert collect_tuples(revisions.revision_profile(readings_df, hot_key_rows)) == [
        ("D", 1, 3, 1, 1, 3),
        ("D", 3, 2, 0, 2, 7),
        ("D", 4, 1, 0, 0, None),
    ]


def test_only_late_arriving_changes_require_backfill():
    def get_backfill_counts(*versions):
        return collect_tuples(
            revisions.find_backfill_ranges(log(*versions)), "n_missing", "n_stale"
        )

    assert get_backfill_counts((5, at(16, 23)), (5, at(40))) == []
    assert get_backfill_counts((5, at(17, 0))) == [(1, 0)]
    assert get_backfill_counts((5, at(2)), (None, at(40))) == [(0, 1)]


def test_gaps_merge_null_and_missing_days_and_include_series_boundaries():
    rows = series([None, 1, 0]) + series([None], first=5) + series([-1, None], first=8)
    assert collect_tuples(
        quality.find_series_gaps(make_df(PANEL_SCHEMA, rows + series([1, 2], "SOUTH")))
    ) == [
        ("NORTH", day(1), day(1), 1, 0),
        ("NORTH", day(4), day(7), 4, 3),
        ("NORTH", day(9), day(9), 1, 0),
    ]


def test_anomalies_are_detected_relative_to_preceding_values():
    values = [100, 100, None, 100, 150, 226, 66, 0, 100]
    assert collect_tuples(
        quality.find_suspect_demand(make_df(PANEL_SCHEMA, series(values))),
        "date",
        "reason",
    ) == [
        (day(4), "stuck"),
        (day(6), "spike"),
        (day(7), "dip"),
        (day(8), "not_positive"),
    ]


def test_anomaly_does_not_mask_subsequent_anomalies():
    rows = series([100, 101, 102, 103, 0, 104, 30])
    rows += series([100, 101, 102, 103, 200, 202, 204], "B")
    assert collect_tuples(
        quality.find_suspect_demand(make_df(PANEL_SCHEMA, rows)), "demand_mwh", "reason"
    ) == [
        (0, "not_positive"),
        (30, "dip"),
        *((value, "spike") for value in (200, 202, 204)),
    ]


def test_quality_checks_count_null_rows_and_duplicate_values():
    df = make_df({"code": "string"}, [("a",)] * 3 + [("A",), (None,), (None,)])
    expectations = dict.fromkeys(
        ["full", "empty"], quality.TableExpectations(["code"], ["code"])
    )
    assert collect_tuples(
        quality.run_quality_checks({"full": df, "empty": df.limit(0)}, expectations)
    ) == [
        ("empty", "code", "not_null", 0, True),
        ("empty", "code", "unique", 0, True),
        ("full", "code", "not_null", 2, False),
        ("full", "code", "unique", 1, False),
    ]
