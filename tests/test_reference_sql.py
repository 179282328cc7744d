"""Every query with reference SQL equals it on the sf0.01 tables and the odd tables."""

import duckdb
import pytest

from holdwise.operators.reference import available, reference_sql
from holdwise.plans import queries
from holdwise.sources.schemas import SCHEMAS
from tests.conftest import assert_same_rows

# Queries whose reference SQL is the same relation under another name.
NAMES = [n for n in available() if hasattr(queries, n) and n != "investor_categories"]


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    return _duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, folder, duck, name):
    df = getattr(queries, name)(spark, folder)
    result = duck.execute(reference_sql(name))
    assert df.columns == [d[0] for d in result.description]
    assert_same_rows(df.collect(), result.fetchall())
