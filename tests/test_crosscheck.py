"""Compare each query that has reference SQL against DuckDB on sample, edge-case and empty tables."""

import importlib
import pkgutil
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from shelfline import analytics, crosscheck, feeds, plans, streaming
from tests.compare import assert_matches_sql
from tests.landed import write_landing_tables
from tests.odd_tables import EdgeCaseTableGenerator

STATEMENTS = crosscheck.load_sql_statements()
MODULES = [
    importlib.import_module(module_info.name)
    for package in (analytics, feeds, plans, streaming)
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
]
QUERIES = {
    name: getattr(module, name)
    for module in MODULES
    for name in STATEMENTS
    if hasattr(module, name)
}


@pytest.fixture(scope="module")
def comparison(
    request, spark, samples, tmp_path_factory
) -> Iterator[Callable[[str, str], Future]]:
    """Run the selected comparisons concurrently, since a single one on small tables leaves most cores idle."""
    data_dirs = {
        "sample": str(samples / "sf0.01"),
        "odd": write_landing_tables(
            tmp_path_factory.mktemp("odd"), **EdgeCaseTableGenerator(seed=1).tables()
        ),
        "empty": write_landing_tables(tmp_path_factory.mktemp("empty")),
    }

    def compare(name: str, tables: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[tables]), STATEMENTS[name], data_dirs[tables]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    futures = {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    yield lambda name, tables: futures[name, tables]
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparison, name, tables):
    comparison(name, tables).result()
