"""Tests for jobs that have an equivalent reference SQL query."""

import pytest
from tidyacre.jobs import all_jobs
from tidyacre.statements import build_statement

# These jobs either read no source directory, or train a model and then score a property roll in a
# separate step.
JOBS_WITHOUT_SQL_REFERENCE = (
    "acquire_in_database",
    "load_sale_deliveries",
    "roll_error_scoring",
)


@pytest.mark.parametrize(
    "name", [name for name in all_jobs() if name not in JOBS_WITHOUT_SQL_REFERENCE]
)
def test_job_reads_each_table_once(run, name):
    """Each database read extracts a new snapshot, so repeated reads could be inconsistent."""
    tables = run(name).tables_read
    assert len(tables) == len(set(tables))
