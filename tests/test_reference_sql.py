"""Every plan with a SQL statement of its result matches DuckDB.

Runs on the `odd` tables (nulls, repeated rows, repeated keys, untidy codes);
set VAULTLINE_SQL_SF=sf0.01 (or another folder name) to use another copy.
"""

import os

import pytest

from vaultline.plans import reference_sql, reference_sql_names
from vaultline.queries import QUERIES

from helpers import assert_same_rows, duck

NAMES = [n for n in reference_sql_names() if n in QUERIES]


@pytest.fixture(scope="module")
def sql_dir(data_root):
    return os.path.join(data_root, os.environ.get("VAULTLINE_SQL_SF", "odd"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sql_dir, name):
    got = [tuple(r) for r in QUERIES[name](spark, sql_dir).collect()]
    expected = duck(reference_sql(name), sql_dir)
    assert_same_rows(got, expected)
