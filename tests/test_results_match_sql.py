"""Check that every lake job with a reference SQL query matches it exactly on both sample and edge-case data."""

import importlib
import inspect
import pkgutil
from pathlib import Path

import pytest

from tallyhouse import learning, plans, quality, reports
from tallyhouse.crosscheck import get_job_sql
from tests.comparing import comparisons_in_progress

PACKAGES = (learning, plans, quality, reports)
MODULES = [
    importlib.import_module(f"{package.__name__}.{module_info.name}")
    for package in PACKAGES
    for module_info in pkgutil.iter_modules(package.__path__)
]
JOBS = [
    function
    for module in MODULES
    for _, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and get_job_sql(function)
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    yield from comparisons_in_progress(request, spark)


@pytest.mark.parametrize("lake", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_result_matches_sql(comparisons, job, lake):
    comparisons[job, lake].result()


def test_every_sql_file_is_used():
    query_names = {
        path.stem
        for package in PACKAGES
        for path in Path(package.__file__).parent.glob("sql/*.sql")
    }
    assert query_names == {job.__name__ for job in JOBS} | {"compacted_months"}
