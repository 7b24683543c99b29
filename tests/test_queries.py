"""Compare each query that has reference SQL against that SQL, on regular and edge-case data."""

from __future__ import annotations

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from layerflow.queries.catalogue import all_queries, get_reference_sql
from layerflow.sources.warehouse import Table
from tests.compare import assert_matches_sql, get_physical_plan

EXACT_QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}

UNSCALABLE_OPERATOR_PATTERN = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"


def assert_scalable(df) -> None:
    match = re.search(UNSCALABLE_OPERATOR_PATTERN, get_physical_plan(df))
    assert not match, f"the plan has a {match[0]}"


@pytest.fixture(scope="module")
def checked_writes():
    """Check the physical plan of every write, since a query's final plan may only scan the written output."""

    def with_plan_check(write):
        def check_and_write(writer, *args, **kwargs):
            assert_scalable(writer._df)
            write(writer, *args, **kwargs)

        return check_and_write

    with pytest.MonkeyPatch.context() as patch:
        for method in ("parquet", "save", "saveAsTable"):
            patch.setattr(
                DataFrameWriter,
                method,
                with_plan_check(getattr(DataFrameWriter, method)),
            )
        yield


@pytest.fixture(scope="module")
def comparisons(request, checked_writes, spark, huge, data_dir, awkward_dir):
    """Run the selected comparisons concurrently, since each mostly waits on small Spark jobs."""

    def compare(name: str, dataset: str) -> None:
        query = EXACT_QUERIES[name]
        session, input_dir = (
            (spark, data_dir) if dataset == "ordinary" else (huge, awkward_dir)
        )
        result = query(session, input_dir)
        assert_scalable(result)
        assert_matches_sql(result, get_reference_sql(query), input_dir)

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if getattr(item, "function", None) is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["ordinary", "awkward"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_its_sql(comparisons, name, data):
    comparisons[name, data].result()


def test_plan_check_detects_cross_join_before_write(checked_writes, spark, warehouse):
    pairs = spark.range(2).crossJoin(spark.range(2).toDF("other"))
    with pytest.raises(AssertionError, match="NestedLoopJoin"):
        warehouse.step().replace(Table("gold", "pairs"), pairs)


def test_query_docs_are_up_to_date():
    markdown = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    docstrings = {name: inspect.getdoc(query) for name, query in all_queries().items()}
    assert dict(re.findall(r"^- `(\w+)`: (.*)$", markdown, re.MULTILINE)) == docstrings
