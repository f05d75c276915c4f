"""Test that each plan with a SQL definition returns the same rows as that SQL query."""

import importlib
import inspect
import pkgutil

import pytest

from gridtide import plans
from gridtide.plans.definitions import SQL_DIR, load_query
from tests.comparison import assert_same_rows, run_sql

MODULES = [
    importlib.import_module(f"{plans.__name__}.{module.name}")
    for module in pkgutil.iter_modules(plans.__path__)
]
PLANS_WITH_SQL = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and (SQL_DIR / f"{name}.sql").is_file()
}
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
]


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql_definition(spark, data_dir, name, capsys):
    result_df = PLANS_WITH_SQL[name](spark, data_dir)
    assert_same_rows(result_df, run_sql(load_query(name), data_dir))

    result_df.explain()
    physical_plan = capsys.readouterr().out
    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in physical_plan
    ]
