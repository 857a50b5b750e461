"""Compare each built-in query with its DuckDB reference SQL on sample, edge-case and empty datasets.

The edge-case dataset runs in the `cramped_spark` session to verify that salted joins and split windows return the same
rows. That session also checks the physical plan of every result and every materialized intermediate step.
"""

import re
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.compare import assert_matches_sql, collect_rows
from upswell import scratch_scope
from upswell.operators.skew import BROADCAST_BYTES_SETTING
from upswell.queries import (
    jobs_sql,
    marts_sql,
    networks_sql,
    reports_sql,
    scoring_sql,
    serving_sql,
    upkeep_sql,
)
from upswell.queries.catalogue import QUERIES

STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        marts_sql,
        jobs_sql,
        serving_sql,
        scoring_sql,
        reports_sql,
        upkeep_sql,
        networks_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}
SESSIONS = {"sample_dir": "spark", "odd_dir": "cramped_spark", "empty_dir": "spark"}


def assert_scalable_plan(df: DataFrame) -> None:
    if df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, None):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not re.search("Python|Arrow|CartesianProduct|NestedLoopJoin", plan)


def with_plan_check(write: Callable) -> Callable:
    def check_plan_and_write(writer: DataFrameWriter, *args: object) -> None:
        assert_scalable_plan(writer._df)
        write(writer, *args)

    return check_plan_and_write


def check(spark: SparkSession, data_dir: str, name: str) -> None:
    with scratch_scope():
        result_df = QUERIES[name](spark, data_dir)
        assert_scalable_plan(result_df)
        if name in STATEMENTS:
            assert_matches_sql(result_df, STATEMENTS[name], data_dir)
        else:
            collect_rows(result_df)


@pytest.fixture(scope="module")
def checks(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected checks concurrently, since a single small query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    get_fixture = request.getfixturevalue
    pool = ThreadPoolExecutor(max_workers=6)
    with pytest.MonkeyPatch.context() as monkeypatch:
        for method_name in ("parquet", "insertInto"):
            monkeypatch.setattr(
                DataFrameWriter,
                method_name,
                with_plan_check(getattr(DataFrameWriter, method_name)),
            )
        yield {
            (data, name): pool.submit(
                check, get_fixture(SESSIONS[data]), get_fixture(data), name
            )
            for data, name in [(case["data"], case["name"]) for case in cases]
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("data", SESSIONS)
def test_query_matches_reference_sql(checks, data, name):
    checks[data, name].result()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
@pytest.mark.parametrize("data", ["odd_dir", "empty_dir"])
def test_query_without_reference_sql_runs_successfully(checks, data, name):
    checks[data, name].result()
