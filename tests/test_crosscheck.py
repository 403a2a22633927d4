"""Tests that compare each job that has a reference SQL query with DuckDB's result."""

import pytest

from settlebook.cli import JOBS
from settlebook.plans.crosscheck import get_sql_path, build_job_sql
from settlebook.session import session_settings
from tests.support.crosscheck import assert_matches_sql, data_folder

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_sql_path(job).exists()]
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, name):
    data_dir = data_folder("sf0.01")
    result_df = JOBS[name](spark, data_dir)
    assert_matches_sql(result_df, build_job_sql(JOBS[name]), data_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_large_data_code_paths_match_reference_sql_on_edge_cases(
    spark, as_if_large, awkward_dir, capsys, name
):
    # The data includes a timestamp that falls in this time zone's daylight saving gap.
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        result_df = JOBS[name](spark, awkward_dir)
        assert_matches_sql(result_df, build_job_sql(JOBS[name]), awkward_dir)
    result_df.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
