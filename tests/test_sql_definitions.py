"""Check that every query with a SQL definition returns the same columns and rows as that SQL does in DuckDB."""

import pytest

from fleetgauge.plans.catalog import discover_queries, load_sql_definitions
from tests.building import without_broadcasts
from tests.comparing import assert_matches_sql

pytestmark = pytest.mark.usefixtures("side_by_side")

QUERIES = discover_queries()
DEFINITIONS = load_sql_definitions()


@pytest.mark.parametrize("name", sorted(DEFINITIONS))
def test_query_matches_sql_definition(spark, data_dir, awkward_dir, name):
    session = without_broadcasts(spark) if data_dir == awkward_dir else spark
    assert_matches_sql(QUERIES[name](session, data_dir), DEFINITIONS[name], data_dir)
