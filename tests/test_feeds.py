"""Tests for payload parsing. All bodies are synthetic, and many are deliberately malformed."""

import json

from gridtide import schemas
from gridtide.operators import fetching
from gridtide.sources import demand_feed, scoring_feed, weather_feed
from tests.builders import (
    at,
    day,
    entry,
    make_df,
    make_demand_page,
    registry,
    response,
    collect_tuples,
)


def parse_pages(*pages):
    return demand_feed.parse_pages(make_df(schemas.DEMAND_PAGES, pages))


def parse_responses(*responses):
    return weather_feed.parse_responses(make_df(schemas.WEATHER_RESPONSES, responses))


def test_only_finite_decimal_values_are_parsed():
    valid_cases = [
        ("100", 100),
        (" -7.5 ", -7.5),
        ("+1e3", 1000),
        (".5", 0.5),
        (12, 12),
        (2.5, 2.5),
    ]
    invalid_values = [
        "",
        "NaN",
        "Infinity",
        "1,234",
        "12d",
        "0x10",
        "1e999",
        "7\n",
        None,
        True,
        [1],
    ]
    cases = [*valid_cases, *((value, None) for value in invalid_values)]
    entries = [entry(index, value) for index, (value, _) in enumerate(cases)]
    actual = collect_tuples(
        demand_feed.entries(parse_pages(make_demand_page(entries))), "period", "value"
    )
    assert [value for _, value in actual] == [expected for _, expected in cases]


def test_entries_with_invalid_keys_are_counted_without_dropping_valid_entries():
    invalid_periods = [
        "2024-02-30",
        "2024-1-5",
        "2024-01-05T00",
        " 2024-01-05",
        "",
        None,
        20240105,
    ]
    bad_entries = [entry(1, 1, period=period) for period in invalid_periods]
    bad_entries += [entry(1, 1, respondent=None), entry(1, 1, type=None)]
    bad_entries += [{}, None, 3, "text", [entry(1, 1)]]
    parsed_df = parse_pages(
        make_demand_page(
            [entry(1, 10, note={"a": [1]}), *bad_entries, entry(2, 20, timezone=None)]
        )
    )
    assert collect_tuples(demand_feed.entries(parsed_df), "value", "timezone") == [
        (10, "Central"),
        (20, None),
    ]
    assert collect_tuples(
        demand_feed.build_quarantine_rows(parsed_df), "reason", "n_bad_entries"
    ) == [("bad_entries", len(bad_entries))]


def test_malformed_pages_yield_no_rows_and_are_quarantined_once():
    valid_body = json.dumps({"response": {"data": [entry(1, 1)]}})
    not_json = [
        None,
        "",
        " ",
        "<html>",
        valid_body[:-1],
        valid_body[:40],
        valid_body + "}",
        valid_body + " x",
        valid_body + valid_body,
    ]
    not_json += [
        valid_body.replace('"', "'"),
        valid_body.replace(": 1}", ": NaN}"),
        f"{valid_body},{valid_body}",
    ]
    not_json += [
        valid_body + ',"x":1',
        valid_body + ',"x"]',
        valid_body + "]",
        valid_body + ",",
        f'"x":{valid_body}',
    ]
    bad_shape = [
        "{}",
        "null",
        "7",
        f"[{valid_body}]",
        '{"response": 1}',
        '{"response": {"data": {}}}',
    ]
    pages = [
        make_demand_page(body, offset=offset)
        for offset, body in enumerate(not_json + bad_shape)
    ]
    parsed_df = parse_pages(*pages, *pages, make_demand_page([], offset=99))
    assert demand_feed.entries(parsed_df).isEmpty()
    quarantine_df = demand_feed.build_quarantine_rows(parsed_df)
    assert collect_tuples(
        quarantine_df, "page_offset", "body", "reason", "n_bad_entries"
    ) == [
        (offset, body, "not_json" if body in not_json else "bad_shape", None)
        for offset, body in enumerate(not_json + bad_shape)
    ]


def test_request_status_uses_latest_parseable_attempt_per_page():
    entries = [entry(1, 1), entry(2, 2)]
    parsed_df = parse_pages(
        make_demand_page(entries[:1], "whole", 0, at(1), total=3),
        make_demand_page(entries, "whole", 0, at(2), total=3),
        make_demand_page("<html>", "whole", 0, at(3)),
        make_demand_page(entries[:1], "whole", 2, total=3),
        make_demand_page([], "empty"),
        make_demand_page(entries, "dry", 0, total=9),
        make_demand_page([], "dry", 2, total=9),
        make_demand_page(None, "dry", 4),
        make_demand_page(entries, "short", total=9),
        make_demand_page(None, "lost"),
    )
    assert collect_tuples(demand_feed.compute_request_status(parsed_df)) == [
        ("dry", 2, 2, 9, "exhausted"),
        ("empty", 1, 0, 0, "complete"),
        ("lost", 0, 0, None, "incomplete"),
        ("short", 1, 2, 9, "incomplete"),
        ("whole", 2, 3, 3, "complete"),
    ]


def test_only_missing_pages_of_incomplete_requests_are_selected_for_retry():
    entries = [entry(1, 1), entry(2, 2)]
    parsed_df = parse_pages(
        *(make_demand_page(entries, "holes", offset, total=10) for offset in (2, 8)),
        *(
            make_demand_page("<html>", "holes", 6, at(day_number))
            for day_number in (1, 2, 2)
        ),
        make_demand_page(None, "holes", 8, at(30)),
        make_demand_page(None, "lost"),
        make_demand_page(entries, "whole"),
        make_demand_page([], "dry", total=9),
        *(make_demand_page(entries, "wide", offset, total=12) for offset in (0, 6)),
    )
    assert collect_tuples(demand_feed.find_missing_pages(parsed_df)) == [
        ("holes", "NORTH", "Central", 0, 2, 0),
        ("holes", "NORTH", "Central", 4, 6, 0),
        ("holes", "NORTH", "Central", 6, 8, 2),
        ("lost", "NORTH", "Central", 0, None, 1),
        ("wide", "NORTH", "Central", 2, 6, 0),
        ("wide", "NORTH", "Central", 8, 12, 0),
    ]


def test_fetch_start_date_depends_on_latest_reading_per_series():
    latest_days = {"CURRENT": 29, "JUST IN": 15, "BEHIND": 14, "UNLISTED": 1}
    readings = [
        (day(day_number), code, "D", 1, at(30))
        for code, day_number in latest_days.items()
    ]
    plan_df = fetching.build_fetch_plan(
        registry("CURRENT", "JUST IN", "BEHIND", "NEW"),
        make_df(schemas.DEMAND_READINGS, readings),
        make_df(schemas.WEATHER_READINGS),
        today=day(31),
    )
    assert collect_tuples(
        plan_df, "ba_code", "feed", "start_date", "end_date", "reason"
    ) == [
        ("BEHIND", "demand", day(15), day(30), "catch_up"),
        ("CURRENT", "demand", day(16), day(30), "window"),
        ("JUST IN", "demand", day(16), day(30), "window"),
        ("NEW", "demand", fetching.HISTORY_START, day(30), "history"),
    ]


def test_fetch_plan_covers_all_three_endpoints_for_series_with_location():
    registry_df = make_df(
        schemas.REGISTRY, [("NORTH", "North", "Central", "Town", 45, -93, "Etc/GMT+6")]
    )
    readings_dfs = make_df(schemas.DEMAND_READINGS), make_df(
        schemas.WEATHER_READINGS, [(day(30), "NORTH")]
    )
    plan_df = fetching.build_fetch_plan(
        registry_df, *readings_dfs, today=day(31), history_start=day(1)
    )
    assert collect_tuples(
        plan_df, "feed", "endpoint", "types", "timezone", "start_date", "end_date"
    ) == [
        ("demand", None, "D,DF", "Central", day(1), day(30)),
        ("weather", "archive", None, "Etc/GMT+6", day(17), day(31)),
        ("weather", "forecast", None, "Etc/GMT+6", day(31), day(37)),
    ]


def test_only_json_numbers_are_parsed_as_temperatures():
    mean_temps = {
        1: 21.5,
        "2024-13-01": 9,
        3: "21.5",
        4: None,
        5: True,
        6: [1],
        7: -3,
        8: 1e-7,
    }
    parsed_df = parse_responses(response(mean_temps), response(mean_temps))
    assert collect_tuples(
        weather_feed.extract_daily_observations(parsed_df), "position", "temp_mean_c"
    ) == [
        (0, 21.5),
        *((position, None) for position in (2, 3, 4, 5)),
        (6, -3),
        (7, 1e-7),
    ]
    assert collect_tuples(
        weather_feed.rejects(parsed_df), "reason", "n_bad_entries"
    ) == [("bad_entries", 1)]


def test_object_with_duplicate_keys_is_parsed_as_null_temperature():
    mean_temps = {1: 21.5, 2: "OBJECT", 3: "21.5", 4: 'a "7" \\', 5: -3, 6: None}
    parsed_df = parse_responses(
        response(response(mean_temps)[-1].replace('"OBJECT"', '{"a":1,"a":2}'))
    )
    actual = collect_tuples(
        weather_feed.extract_daily_observations(parsed_df), "date", "temp_mean_c"
    )
    assert actual == [
        (day(day_number), {1: 21.5, 5: -3}.get(day_number)) for day_number in mean_temps
    ]
    assert weather_feed.rejects(parsed_df).isEmpty()


def test_weather_and_scoring_feeds_reject_json_with_trailing_content():
    weather_df = parse_responses(response(response({1: 5})[-1] + ',"x":1'))
    request_df = make_df(
        schemas.SCORING_REQUESTS, [(1, at(1), '{"instances":[{}]},"x":1')]
    )
    for parsed_df in (weather_df, scoring_feed.parse_requests(request_df)):
        assert collect_tuples(parsed_df, "reason") == [("not_json",)]


def test_weather_arrays_must_be_present_and_equal_length():
    daily = json.loads(response({1: 5, 2: 6})[-1])["daily"]
    malformed_payloads = [
        {**daily, "temperature_2m_min": bad_value}
        for bad_value in ([1], None, "none", {})
    ]
    parsed_df = parse_responses(
        *(
            response(json.dumps({"daily": arrays}), f"w{n}")
            for n, arrays in enumerate(malformed_payloads)
        ),
        response({}, "no days"),
    )
    assert weather_feed.extract_daily_observations(parsed_df).isEmpty()
    assert collect_tuples(weather_feed.rejects(parsed_df), "reason") == [
        ("bad_shape",)
    ] * len(malformed_payloads)


def test_forecasts_are_limited_to_seven_days_and_excluded_from_observations():
    mean_temps = dict.fromkeys(range(20, 30), 5)
    parsed_df = parse_responses(
        response(mean_temps, endpoint="forecast", fetched=at(20, 23))
    )
    assert weather_feed.get_latest_observations(parsed_df).isEmpty()
    assert collect_tuples(
        weather_feed.extract_daily_forecasts(parsed_df), "date", "lead_days"
    ) == [(day(20 + lead_days), lead_days) for lead_days in range(7)]


def test_scoring_request_yields_one_instance_per_array_element():
    instances = [
        {"other": 1, "code": "A", "x": 2},
        {"x": "2", "code": None},
        {},
        None,
        5,
    ]
    bodies = [
        json.dumps({"instances": instances}),
        '{"instances": []}',
        '{"instances": [',
        "{}",
    ]
    requests_df = make_df(
        schemas.SCORING_REQUESTS, [(n, at(1), body) for n, body in enumerate(bodies)]
    )
    parsed_df = scoring_feed.parse_requests(requests_df)
    assert collect_tuples(
        scoring_feed.instances(parsed_df, ["x"], ["code"]), "position", "x", "code"
    ) == [
        (0, 2, "A"),
        *((position, None, None) for position in range(1, 5)),
    ]
    assert collect_tuples(
        scoring_feed.get_rejected_requests(parsed_df), "request_id", "reason", "body"
    ) == [
        (2, "not_json", bodies[2]),
        (3, "bad_shape", bodies[3]),
    ]
