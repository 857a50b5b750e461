"""Salted, sliced, iterative and merge queries must return the same rows when Spark recomputes lost partitions."""

import pytest

from tests.compare import assert_matches_sql
from tests.faults import losing_the_executor
from upswell.queries import (
    networks,
    networks_sql,
    reports,
    reports_sql,
    upkeep,
    upkeep_sql,
)

STATEMENTS = {
    reports.rank_movers: reports_sql.RANK_MOVERS,
    networks.star_rings: networks_sql.STAR_RINGS,
    upkeep.merge_late_events: upkeep_sql.MERGE_LATE_EVENTS,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql_after_executor_loss(cramped_spark, odd_dir, query):
    with losing_the_executor(cramped_spark, every_seconds=0.5, times=12):
        assert_matches_sql(query(cramped_spark, odd_dir), STATEMENTS[query], odd_dir)
