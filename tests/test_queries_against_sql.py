"""Test each query against its reference SQL on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.queries.listing import get_all_queries, get_reference_sql
from tests.awkward_tables import write_tables
from tests.support import assert_matches_sql, get_physical_plan, collect_sorted_rows

# The live download would call the real service. `test_rate_download` covers it with a stub.
QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if name != "candle_fetch_live"
}


def check(spark, query, folder):
    result = query(spark, folder)
    assert not re.search("Cartesian|NestedLoop|Python", get_physical_plan(result))
    if reference_sql := get_reference_sql(query):
        assert_matches_sql(result, reference_sql, folder)
    else:
        # The output is tested elsewhere, so only check that the query runs without error.
        collect_sorted_rows(result)


@pytest.fixture(scope="module")
def checks(request, spark, data_root, awkward_dir, tmp_path_factory):
    """Run the selected checks concurrently, since a single check leaves most cores idle."""
    folders = {
        "sample": str(data_root / "sf0.001"),
        "awkward": awkward_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            check, spark, QUERIES[case["name"]], folders[case["tables"]]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(checks, name, tables):
    if (name, tables) == ("combine_rate_files", "empty"):
        with pytest.raises(FileNotFoundError, match="no CSV file found"):
            checks[name, tables].result()
    else:
        checks[name, tables].result()
