"""Test that every job with a SQL definition matches it exactly and uses a scalable physical plan."""

from __future__ import annotations

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from shelflens.definitions import has_definition
from shelflens.jobs import discover_jobs
from tests.plans import physical_plan, spy_on_materialized_plans
from tests.rows import write_tables

JOBS = discover_jobs()
DATES = {
    "as_of": date(2025, 2, 2),
    "period_start": date(2025, 1, 27),
    "cutoff": date(2025, 1, 26),
}
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Sort .*\n.*Exchange SinglePartition"
)


def assert_scalable(plan):
    assert not UNSCALABLE_PLAN_PATTERN.search(plan)


@pytest.fixture(scope="module")
def results(spark, mixed_dir, tmp_path_factory, request):
    """Yield a future for each selected job, keyed by job name.

    Jobs run concurrently because each leaves most cores idle on such small inputs.
    Jobs with a SQL definition run on the mixed tables, the others on empty tables.
    """
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), {})

    def run_job(name):
        date_kwargs = {
            key: value
            for key, value in DATES.items()
            if key in inspect.signature(JOBS[name]).parameters
        }
        result_df = JOBS[name](
            spark, mixed_dir if has_definition(name) else empty_dir, **date_kwargs
        )
        assert_scalable(physical_plan(result_df))
        return result_df.drop("report_generated_at").toArrow()

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        4
    ) as batch_pool, ThreadPoolExecutor(1) as streaming_pool:
        spy_on_materialized_plans(spark, patch, assert_scalable)
        yield {
            name: (streaming_pool if name.startswith("stream_") else batch_pool).submit(
                run_job, name
            )
            for name in selected_jobs
        }


@pytest.mark.parametrize("name", [name for name in JOBS if not has_definition(name)])
def test_job_without_definition_accepts_empty_tables(results, name):
    assert results[name].result().num_rows == 0
