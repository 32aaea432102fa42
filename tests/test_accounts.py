"""Agreed prices, handovers and positions, against DuckDB SQL that compares every pair of rows."""

from pathlib import Path

import pytest

from salesmart.plans import accounts
from tests.oracle import assert_matches

PLANS = Path(accounts.__file__).parent


@pytest.mark.parametrize("name", ["price_agreement_check", "handover_impact", "customer_location_check"])
@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_matches_sql(spark, request, name, scale):
    folder = request.getfixturevalue(scale)
    assert assert_matches(getattr(accounts, name)(spark, folder), folder, (PLANS / f"{name}.sql").read_text()) > 0
