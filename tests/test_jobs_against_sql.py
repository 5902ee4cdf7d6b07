"""Every job that has a plain SQL statement returns exactly what the statement does."""

import pytest

from clickloom import replays
from clickloom.expected import build_expected_sql
from clickloom.jobs import JOBS
from tests.comparing import assert_same_table, compute_expected


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if build_expected_sql(job)]
)
def test_job_matches_its_statement(name, on_all_inputs, ahead):
    def check(job_name):
        job = getattr(replays, job_name, JOBS[job_name])
        on_all_inputs(
            lambda session, data_dir: assert_same_table(
                job(session, data_dir), compute_expected(job, data_dir)
            )
        )

    ahead(check, name)
