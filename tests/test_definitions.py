"""Compare every job that produces exact results with its reference SQL definition."""

import pytest

from depotwatch import catalog
from depotwatch.definitions import sql_definition
from depotwatch.operators.skew import GROUP_ROWS_SETTING
from tests.support import assert_matches_definition

JOBS = catalog.get_jobs()
JOBS_WITH_DEFINITIONS = [name for name, job in JOBS.items() if sql_definition(job)]


def verify_and_count_rows(spark, job_name, data_dir):
    """Run the job, verify it against its SQL definition if it has one, and return the row count."""
    result_df = JOBS[job_name](spark, data_dir)
    return (
        assert_matches_definition(JOBS[job_name], result_df, data_dir)
        if job_name in JOBS_WITH_DEFINITIONS
        else len(result_df.collect())
    )


class TestSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, spark, small_dir, side_by_side):
        return side_by_side(lambda name: verify_and_count_rows(spark, name, small_dir))

    @pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
    def test_matches_sql_definition(self, runs, request, name):
        runs[request.node.name].result()


class TestAwkwardTablesWithGroupsSplit:
    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, spark, awkward_dir, side_by_side):
        session = spark.newSession()
        session.conf.set(GROUP_ROWS_SETTING, "3")
        return side_by_side(
            lambda name: verify_and_count_rows(session, name, awkward_dir)
        )

    @pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
    def test_matches_sql_definition(self, runs, request, name):
        assert runs[request.node.name].result() > 0


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, spark, empty_dir, side_by_side):
        return side_by_side(lambda name: verify_and_count_rows(spark, name, empty_dir))

    @pytest.mark.parametrize("name", JOBS)
    def test_matches_sql_definition_or_is_empty(self, runs, request, name):
        assert runs[request.node.name].result() == 0 or name in JOBS_WITH_DEFINITIONS
