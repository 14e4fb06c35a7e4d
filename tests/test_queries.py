"""Check that each query with reference SQL matches its columns, types and rows."""

import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from flightlake.errors import EmptyStageError
from flightlake.queries.catalog import all_queries
from flightlake.queries.sql_text import sql_text, list_sql_queries
from tests.comparison import assert_matches_sql

# These queries load a layer, so they raise EmptyStageError when a stage is empty.
QUERIES_REQUIRING_ROWS = {
    "dashboard_star_schema",
    "gold_export_csv",
    "gold_export_parquet",
    "gold_registry_refresh",
    "gold_states_rebuild",
    "lake_audited_run",
    "lake_compact_run",
    "lake_full_run",
    "lake_incremental_run",
    "lake_resume_after_stop",
    "registry_bronze_load",
    "registry_silver_load",
    "silver_hour_range_scan",
    "states_bronze_load",
    "states_silver_load",
}


@pytest.fixture(scope="module")
def checks(
    request, spark, large_spark, sample_dir, odd_dir, empty_dir
) -> Iterator[dict]:
    """Run the selected checks concurrently, since each is too small to keep all cores busy."""
    inputs = {
        "sample": (spark, sample_dir),
        "odd": (large_spark, odd_dir),
        "empty": (spark, empty_dir),
    }

    def check_query(tables: str, name: str) -> None:
        session, data_dir = inputs[tables]
        result_df = all_queries()[name](session, data_dir)
        if name in list_sql_queries():
            assert_matches_sql(result_df, sql_text(name), data_dir)
        else:
            result_df.collect()

    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module and "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(check_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(set(all_queries()) - set(list_sql_queries())))
@pytest.mark.parametrize("tables", ["odd"])
def test_query_without_sql_handles_edge_case_rows(checks, tables, name):
    checks[tables, name].result()


@pytest.mark.parametrize("name", sorted(set(all_queries()) - QUERIES_REQUIRING_ROWS))
@pytest.mark.parametrize("tables", ["empty"])
def test_query_handles_empty_tables(checks, tables, name):
    checks[tables, name].result()


@pytest.mark.parametrize("name", sorted(QUERIES_REQUIRING_ROWS))
@pytest.mark.parametrize("tables", ["empty"])
def test_load_raises_on_empty_tables(checks, tables, name):
    with pytest.raises(EmptyStageError):
        checks[tables, name].result()


def test_every_sql_query_is_in_catalog():
    assert set(list_sql_queries()) <= set(all_queries())


def test_every_query_has_docstring():
    assert [name for name, query in all_queries().items() if not query.__doc__] == []


def test_guide_lists_every_query():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"(?m)^\| `(\w+)` \|", guide)) == sorted(all_queries())
