"""Every query that has a DuckDB statement returns the same rows as that statement."""

import os

import pytest

from linemill.plans import filetree, jobs, lookup, orders, quality, text, traffic, upserts
from tests.sql_compare import duckdb_rows, spark_rows

MODULES = [text, traffic, orders, lookup, filetree, jobs, upserts, quality]


def _cases():
    out = []
    for module in MODULES:
        for attr in dir(module):
            if not attr.endswith("_SQL"):
                continue
            name = attr[:-4].lower()
            fn = getattr(module, name, None)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__:
                out.append(pytest.param(fn, getattr(module, attr), id=name))
    return out


CASES = _cases()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn, sql", CASES)
def test_query_matches_sql(spark, data_root, scale, fn, sql):
    root = os.path.join(data_root, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no tables at {root}")
    cols, got = spark_rows(fn(spark, root))
    exp_cols, expected = duckdb_rows(root, sql)
    assert cols == exp_cols
    assert len(got) == len(expected)
    assert got == expected


def test_every_module_has_cases():
    assert len(CASES) >= 55
