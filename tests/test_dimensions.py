import datetime as dt

import pytest
from pandas.tseries.holiday import USFederalHolidayCalendar

from gridtide import schemas
from gridtide.jobs import seeds
from gridtide.operators import dimensions
from gridtide.operators.ordering import with_global_row_number
from gridtide.plans.marts import mart_quality_checks
from tests.builders import day, make_df, collect_tuples


def test_holidays_match_pandas_over_sixty_years(spark):
    start = dt.date(1980, 1, 1)
    end = dt.date(2040, 12, 31)
    holidays_df = dimensions.calendar(spark, start, end).where("is_holiday = 1")
    expected = USFederalHolidayCalendar().holidays(start, end, return_name=True)
    assert collect_tuples(holidays_df, "date", "holiday_name") == [
        (d.date(), n) for d, n in expected.items()
    ]


def test_new_year_on_saturday_is_observed_in_previous_year(spark):
    calendar_df = dimensions.calendar(spark, dt.date(2021, 12, 31), dt.date(2022, 1, 1))
    assert collect_tuples(calendar_df) == [
        (dt.date(2021, 12, 31), 4, 0, 12, 2021, "New Year's Day", 1),
        (dt.date(2022, 1, 1), 5, 1, 1, 2022, "none", 0),
    ]


def test_dates_outside_calendar_have_null_attributes():
    result_df = dimensions.with_calendar(
        make_df({"date": "date"}, [(dt.date(1999, 1, 1),), (day(2),)])
    )
    assert collect_tuples(result_df, "dayofweek", "holiday_name") == [
        (None, None),
        (1, "none"),
    ]


def test_registry_seed_round_trips_special_strings(spark, tmp_path):
    # Synthetic names that cover CSV parsing edge cases.
    names = [
        " pad ",
        'say "hi"',
        "a,b",
        "back\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf",
        "\r",
        "#1",
    ]
    names += ["Énergie ☀", '""', '"', "null", "NaN", "\t", "\\N", "\n\n"]
    rows = [(name, name, None, "x", 0.1 + 0.2, -1e-300, name) for name in names]
    empty_row = ("", "", "", "", None, None, "")
    for _ in range(2):
        seeds.build_seeds(make_df(schemas.REGISTRY, [*rows, empty_row]), str(tmp_path))
    assert collect_tuples(seeds.read_registry(spark, str(tmp_path))) == [
        ("", *[None] * 6),
        *sorted(rows),
    ]


@pytest.mark.parametrize("codes", [["A", "A"], ["A", None]])
def test_series_dimension_rejects_duplicate_or_null_codes(codes):
    with pytest.raises(ValueError, match="one code"):
        dimensions.series_dimension(
            make_df(schemas.REGISTRY, [(code,) for code in codes])
        )


def test_mart_quality_checks_count_invalid_codes_without_raising(spark, tmp_path):
    landing_tables = {
        "balancing_authorities": make_df(
            schemas.REGISTRY, [("A",)] * 3 + [("a",), (None,), (None,)]
        ),
        "demand_readings": make_df(schemas.DEMAND_READINGS),
        "weather_readings": make_df(schemas.WEATHER_READINGS),
    }
    for name, df in landing_tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    failed_checks_df = mart_quality_checks(spark, str(tmp_path)).where("not passed")
    assert collect_tuples(failed_checks_df, "mart", "test_name", "n_failures") == [
        ("dim_balancing_authority", "not_null", 2),
        ("dim_balancing_authority", "unique", 1),
    ]


def test_catalog_sorts_case_insensitively_with_null_names_last():
    rows = [("E", None), ("D", "Éa"), ("C", "b"), ("B", "B"), ("A", " z")]
    catalog_df = dimensions.series_catalog(make_df(schemas.REGISTRY, rows))
    assert collect_tuples(catalog_df, "position", "ba_code") == list(
        enumerate("ABCDE", start=1)
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    unsorted_df = isolated_spark.range(5000).selectExpr("id * 7919 % 5000 AS key")
    assert collect_tuples(with_global_row_number(unsorted_df, "key")) == [
        (key, key + 1) for key in range(5000)
    ]
