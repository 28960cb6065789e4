"""Every query that SQL can state gives the same rows as its DuckDB statement.

Run on the smallest stored table set and on the odd-rows set (nulls, repeated
rows and repeated keys), comparing rows as multisets with the same column names.
"""

from __future__ import annotations

import os

import pytest

from oracle import compare, duck_connection
from skyledger.plans import flight_queries
from skyledger.plans.reference_sql import REFERENCE_SQL

SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SETS)
def table_set(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no table set {request.param}")
    return folder, duck_connection(folder)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_sql(spark, table_set, name):
    folder, con = table_set
    result = getattr(flight_queries, name)(spark, folder)
    ok, message = compare(result, con, REFERENCE_SQL[name])
    assert ok, f"{name}: {message}"
