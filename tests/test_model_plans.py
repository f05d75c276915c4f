"""Check model-fitting plans: rows against reference SQL, predictions by held-out accuracy."""

import numpy as np
import pytest
from gridtide.operators.accuracy import PREDICTED
from gridtide.operators.features import NUMERIC_FEATURES
from gridtide.plans import streams
from gridtide.plans.definitions import expand_ctes
from tests.comparison import assert_same_rows, run_sql

FEATURES_NOT_NULL_SQL = " AND ".join(f"{name} IS NOT NULL" for name in NUMERIC_FEATURES)
NUMERIC_FEATURES_SQL = ", ".join(
    f"TRY_CAST((item -> '{n}')::TEXT AS DOUBLE) AS {n}" for n in NUMERIC_FEATURES
)

INSTANCES_SQL = f"""
SELECT request_id, CAST(place - 1 AS INTEGER) AS position,
       {FEATURES_NOT_NULL_SQL} AND (item ->> 'ba_code') || (item ->> 'holiday_name') IS NOT NULL AS complete,
       demand_roll_mean_7 AS usual
FROM (SELECT *, {NUMERIC_FEATURES_SQL}
      FROM (SELECT request_id, unnest(items) AS item, generate_subscripts(items, 1) AS place
            FROM (SELECT request_id, if(json_valid(body), body, NULL) -> '$.instances[*]' AS items
                  FROM scoring_requests)))
"""


@pytest.fixture
def sql(data_dir):
    return lambda query: run_sql(expand_ctes(query), data_dir)


@pytest.fixture
def checked(spark, data_dir, sql):
    """Return a helper that compares a plan and a query on shared columns and joins the results."""

    def run_and_validate(plan, query, join_keys):
        actual = plan(spark, data_dir).toArrow()
        expected = sql(query)
        shared_columns = [
            name for name in expected.column_names if name in actual.column_names
        ]
        assert_same_rows(actual.select(shared_columns), expected.select(shared_columns))
        reference_table = expected.drop_columns(
            [name for name in shared_columns if name not in join_keys]
        )
        joined_pdf = actual.to_pandas().merge(
            reference_table.to_pandas(), on=join_keys, validate="1:1"
        )
        predictions = joined_pdf.filter(like="predicted_").to_numpy()
        assert (
            predictions.size
            and np.isfinite(predictions).all()
            and (predictions >= 0).all()
        )
        return joined_pdf

    return run_and_validate


def median_relative_error(pdf, column):
    return (
        (pdf[column] - pdf.demand_mwh).abs() / pdf.demand_mwh.abs().clip(lower=1)
    ).median()


def assert_beats_seasonal_naive(pdf, column=PREDICTED):
    assert median_relative_error(pdf, column) < median_relative_error(
        pdf, "demand_lag_7"
    )


def assert_near_usual_level(pdf):
    assert ((pdf[PREDICTED] - pdf.usual).abs() <= 0.35 * pdf.usual).mean() >= 0.9


@pytest.mark.parametrize("plan", [streams.stream_score_instances])
def test_scoring_instances(checked, plan):
    scored_pdf = checked(plan, INSTANCES_SQL, ["request_id", "position"])
    assert_near_usual_level(scored_pdf[scored_pdf.complete])
