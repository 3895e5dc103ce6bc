"""Test each built-in query against its equivalent SQL statement."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from rooktally.plans.directory import get_all_queries, get_equivalent_sql
from tests.helpers import assert_matches_sql, get_executed_plan, treated_as_large

WITH_SQL = [query for query in get_all_queries().values() if get_equivalent_sql(query)]


@pytest.fixture(scope="module", params=["small_data", "awkward_data", "empty_data"])
def comparisons(request, spark):
    """Compare each query with its SQL on one dataset and return the completed futures by query.

    Scheduling overhead dominates on such small inputs, so the queries run concurrently.
    """
    data_dir = request.getfixturevalue(request.param)

    def check_query(query):
        result_df = query(spark, data_dir)
        assert_matches_sql(result_df, get_equivalent_sql(query), data_dir)
        assert not re.search(
            "CartesianProduct|BatchEvalPython", get_executed_plan(result_df)
        )

    scale_context = (
        treated_as_large(spark) if request.param == "awkward_data" else nullcontext()
    )
    with scale_context, ThreadPoolExecutor(max_workers=6) as pool:
        return {query: pool.submit(check_query, query) for query in WITH_SQL}


@pytest.mark.parametrize("query", WITH_SQL)
def test_query_matches_equivalent_sql(comparisons, query):
    comparisons[query].result()
