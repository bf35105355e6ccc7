"""Each query against its SQL statement, run by DuckDB over the same tables."""

import pytest

from gridstats import analyses, batch
from tests.conftest import assert_same_rows, data_root, duck

STATED = {n[: -len("_SQL")].lower(): module for module in (batch, analyses) for n in dir(module) if n.endswith("_SQL")}


@pytest.fixture(scope="module")
def con_sf001():
    return duck(f"{data_root()}/sf0.01")


@pytest.fixture(scope="module")
def con_odd():
    return duck(f"{data_root()}/odd")


@pytest.mark.parametrize("name", sorted(STATED))
def test_matches_sql_sf001(spark, con_sf001, name):
    d = f"{data_root()}/sf0.01"
    actual = getattr(STATED[name], name)(spark, d).toPandas()
    expected = con_sf001.execute(getattr(STATED[name], name.upper() + "_SQL")).fetchdf()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", sorted(STATED))
def test_matches_sql_odd_rows(spark, con_odd, name):
    d = f"{data_root()}/odd"
    actual = getattr(STATED[name], name)(spark, d).toPandas()
    expected = con_odd.execute(getattr(STATED[name], name.upper() + "_SQL")).fetchdf()
    assert_same_rows(actual, expected)
