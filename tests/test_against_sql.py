"""Check that every query with a reference DuckDB SQL statement returns the same rows as that statement."""

import importlib
import pkgutil

import pytest

from clicktable import plans
from tests.compare import assert_same_rows, run_sql


def _discover_sql_test_cases() -> list:
    module_infos = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    modules = [
        importlib.import_module(module_info.name) for module_info in module_infos
    ]
    return [
        pytest.param(getattr(module, query_name), statement, id=query_name)
        for module in modules
        for name, statement in vars(module).items()
        if name.endswith("_SQL") and (query_name := name.removesuffix("_SQL").lower())
    ]


@pytest.mark.parametrize("query, statement", _discover_sql_test_cases())
def test_query_matches_sql_on_typical_data(spark, tiny_dir, query, statement):
    assert_same_rows(query(spark, tiny_dir), run_sql(statement, tiny_dir))


@pytest.mark.parametrize("query, statement", _discover_sql_test_cases())
def test_large_data_code_path_matches_sql_on_edge_cases(
    spark, awkward_dir, as_if_large, query, statement
):
    assert_same_rows(query(spark, awkward_dir), run_sql(statement, awkward_dir))
