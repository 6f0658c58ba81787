"""Compare catalog queries with their reference SQL on realistic, edge-case and empty snapshots."""

import pytest

from flowsift.queries.catalog import all_queries, get_reference_sql
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
EMPTY_INPUT_ROW_COUNTS = {
    "setup_tables": 65,
    "daily_runbook": 20,
    "threat_narrative": 1,
    "posture_narrative": 1,
}


@pytest.mark.parametrize("snapshot", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    rows = assert_matches_sql(
        QUERIES[name](spark, data_dir), get_reference_sql(QUERIES[name]), data_dir
    )
    assert rows or snapshot == "empty_dir", "two empty results prove nothing"


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in WITH_SQL])
def test_query_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
