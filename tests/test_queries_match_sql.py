"""Compare each query with its DuckDB reference SQL on clean, messy and empty tables."""

import importlib
import pkgutil

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast import plans
from tests.support import assert_same_rows, parametrize_datasets, run_sql

pytestmark = pytest.mark.usefixtures("shared_features")


def find_queries_with_sql():
    """Pair each query ``name`` with its reference SQL ``NAME`` from the sibling ``_sql`` module."""
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module_info.name.endswith("_sql"):
            statements = vars(importlib.import_module(module_info.name))
            for name, query in vars(
                importlib.import_module(module_info.name[: -len("_sql")])
            ).items():
                if callable(query) and name.upper() in statements:
                    if "data_dir" in query.__annotations__:
                        yield pytest.param(query, statements[name.upper()], id=name)


@parametrize_datasets("small", "messy", "empty")
@pytest.mark.parametrize(("query", "statement"), list(find_queries_with_sql()))
def test_query_matches_sql(spark, data_dir, query, statement):
    actual = query(spark, data_dir)
    expected = run_sql(statement, data_dir)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(actual, expected)
