"""Every query with reference SQL returns the same rows as DuckDB running it."""

import pytest

from fleetlake.plans.reference_sql import all_reference_sql
from fleetlake.registry import QUERIES
from tests.oracle import assert_same

CASES = sorted(all_reference_sql())


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql_sf001(spark, sf001, name):
    assert_same(QUERIES[name](spark, sf001), sf001, all_reference_sql()[name])


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql_odd(spark, odd, name):
    assert_same(QUERIES[name](spark, odd), odd, all_reference_sql()[name])
