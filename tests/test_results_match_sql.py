"""Every job with a reference SQL query must match that query's result on every test dataset."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from deskroute.cli import jobs
from tests.support import assert_matches_sql, get_formatted_plan


def discover_jobs_with_sql():
    """Yield each job ``module.name`` that has a reference query in ``module_sql.NAME``."""
    for name, job in jobs().items():
        sql_module = f"{job.__module__}_sql"
        if find_spec(sql_module) and (
            sql := getattr(import_module(sql_module), name.upper(), None)
        ):
            yield pytest.param(job, sql, id=name)


@pytest.mark.parametrize(("job", "sql"), list(discover_jobs_with_sql()))
def test_job_matches_reference_sql(spark, data_dirs, job, sql):
    def check_dataset(dataset: str) -> None:
        try:
            result_df = job(spark, data_dirs[dataset])
            assert not re.search(
                "CartesianProduct|NestedLoopJoin", get_formatted_plan(result_df)
            )
            assert_matches_sql(result_df, sql, data_dirs[dataset])
        except Exception as error:
            error.add_note(f"on the tables {dataset!r}")
            raise

    # Query planning dominates runtime on datasets this small, so check them concurrently.
    with ThreadPoolExecutor(len(data_dirs)) as pool:
        list(pool.map(check_dataset, data_dirs))
