"""Tests that each query with reference SQL matches it on sample, edge-case and empty tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows, run_sql

_AREAS = (
    "feed",
    "tables",
    "spatial",
    "reports",
    "audits",
    "streams",
    "storms",
    "upkeep",
)


def _collect_query_sql_pairs() -> dict:
    pairs = {}
    for area in _AREAS:
        query_module, sql_module = (
            importlib.import_module(f"boltgrid.queries.{name}")
            for name in (area, f"{area}_sql")
        )
        for name, query in vars(query_module).items():
            if getattr(query, "__module__", None) == query_module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                pairs[name] = query, getattr(sql_module, name.upper())
    return pairs


QUERIES = _collect_query_sql_pairs()


@pytest.fixture(scope="module")
def results(request, spark):
    """Submit the selected cases up front to run concurrently, since each is too small to use all the cores."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        session = spark.newSession()
        assert session.conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"
        return QUERIES[name][0](session, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(request, results, name, tables):
    expected = run_sql(QUERIES[name][1], request.getfixturevalue(tables))
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize(
    "other",
    [
        {"a": [1.0, 1.0, 2.1]},
        {"a": [1.0, 2.0, 2.0]},
        {"a": [1.0, 2.0]},
        {"a": [1.0, None, 2.0]},
        {"a": [1, 1, 2]},
    ],
)
def test_assert_same_rows_detects_value_duplicate_null_and_type_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"a": [2.0, 1.0, 1.0]}), pa.table(other))
