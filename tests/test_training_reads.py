"""Tests for the number of input scans during training and subsequent forecasting."""

import pytest
from gridtide.models.boosting import BoostingSettings
from gridtide.models.encoding import FeatureEncoder
from gridtide.operators import splits
from gridtide.sources.text_files import write_csv
from tests.builders import (
    at,
    day,
    write_landing_file,
    make_seasonal_readings,
    series,
    collect_tuples,
)

SINGLE_TREE_SETTINGS = BoostingSettings(max_depth=2, max_iterations=1)


@pytest.fixture
def files_given_to(monkeypatch):
    """Spy on a function and record the input files of the DataFrame passed to it."""

    def spy_on(module, name):
        original_func = getattr(module, name)
        input_files = set()

        def wrapper(df, *args):
            input_files.update(df.inputFiles())
            return original_func(df, *args)

        monkeypatch.setattr(module, name, wrapper)
        return input_files

    return spy_on


@pytest.fixture
def landing(tmp_path):
    demand, weather = make_seasonal_readings(200)
    write_landing_file(tmp_path, "demand_readings", demand)
    write_landing_file(tmp_path, "weather_readings", weather)
    return str(tmp_path)


def test_encoder_fits_in_two_passes(spark):
    n_rows_read = spark.sparkContext.accumulator(0)
    rows = [
        ("A", "none", 1, 10.0, 10.0),
        ("A", "none", None, 20.0, 10.0),
        ("B", None, 4, 3.0, 6.0),
    ]
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2).map(
            lambda row: n_rows_read.add(1) or row
        ),
        "ba_code string, holiday_name string, month int, demand_mwh double, "
        "demand_roll_mean_28 double",
    )
    encoder = FeatureEncoder.fit(
        df, ["month", "ba_code", "holiday_name"], linear_start=False
    )
    assert encoder.means == {"demand_mwh": 11.0, "month": 2.5}
    assert collect_tuples(encoder.holiday_effects) == [(None, 0.5), ("none", 1.5)]
    assert n_rows_read.value == 2 * len(rows)
