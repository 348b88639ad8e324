"""Every job with a SQL specification matches it, and all jobs handle empty input."""

import pyarrow as pa
import pytest

from clickloom.jobs import discover_jobs
from clickloom.specs import has_specification
from clickloom.workspace import scratch_scope
from tests.support import (
    assert_matches_specification,
    assert_rows,
    run_concurrently,
    write_source,
)

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def sources(awkward, sample, tmp_path_factory) -> dict[str, str]:
    empty = write_source(tmp_path_factory.mktemp("empty"))
    return {"awkward": awkward, "sample": sample, "empty": empty}


@pytest.fixture(scope="module")
def results(request, spark, sources):
    def run_job(name: str, tables: str = "empty") -> pa.Table:
        with scratch_scope():
            return JOBS[name](spark, sources[tables]).drop("task_id").toArrow()

    yield from run_concurrently(request, run_job)


@pytest.mark.parametrize("tables", ["awkward", "sample", "empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if has_specification(name)])
def test_job_matches_sql_specification(results, sources, name, tables):
    assert_matches_specification(
        results(name=name, tables=tables), sources[tables], name
    )


@pytest.mark.parametrize("name", [name for name in JOBS if not has_specification(name)])
def test_job_returns_no_rows_for_empty_tables(results, name):
    assert_rows(results(name=name), [])
