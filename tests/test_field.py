"""Visits that lead to orders and route loads, against DuckDB SQL that compares every visit with every order."""

from pathlib import Path

import pytest

from salesmart.plans import field
from tests.oracle import assert_matches

PLANS = Path(field.__file__).parent


@pytest.mark.parametrize("name", ["visit_conversion", "route_daily_load"])
@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_matches_sql(spark, request, name, scale):
    folder = request.getfixturevalue(scale)
    assert assert_matches(getattr(field, name)(spark, folder), folder, (PLANS / f"{name}.sql").read_text()) > 0
