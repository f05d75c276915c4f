"""Tests for upserting a batch that contains a subset of the target table's columns."""

import re

from gridtide import schemas
from gridtide.operators import upserts
from gridtide.schemas import PANEL_KEY
from tests.builders import at, day, make_df
from tests.comparison import assert_same_rows


def test_partial_merge_and_repartition_use_single_shuffle(capsys):
    codes = "KEPT", "CLEARED", "TWICE", "TWICE", None
    target_rows = [(day(1), code, n, 0, 5, at(2)) for n, code in enumerate(codes)]
    mean_temps = {"CLEARED": None, "TWICE": 6, "NEW": 7, None: 8}
    batch_df = make_df(
        {"date": "date", "ba_code": "string", "temp_mean_c": "double"},
        [(day(1), *entry) for entry in mean_temps.items()],
    )
    target_df = make_df(schemas.WEATHER_READINGS, target_rows)
    merged_df = upserts.merge(
        target_df, batch_df, PANEL_KEY, lambda df: df.repartitionByRange(*PANEL_KEY)
    )
    merged_df.explain()
    assert len(re.findall("Exchange ", capsys.readouterr().out)) == 1
    expected = [
        target_rows[0],
        (day(1), "CLEARED", 1, 0, None, at(2)),
        (day(1), "TWICE", 2, 0, 6, at(2)),
        (day(1), "TWICE", 3, 0, 6, at(2)),
        target_rows[4],
        (day(1), "NEW", None, None, 7),
        (day(1), None, None, None, 8),
    ]
    assert_same_rows(merged_df, make_df(schemas.WEATHER_READINGS, expected))
