"""Compare each job with its DuckDB reference query on typical and edge-case datasets."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from deedlens.catalog import jobs
from tests.compare import assert_matches_sql

JOBS = jobs()
DATASET_FIXTURES = ["small_dir", "awkward_dir", "uniform_dir", "blank_dir", "empty_dir"]

# Jobs with a separate code path for tables too large to broadcast or to sort in a single task.
SIZE_DEPENDENT_JOBS = [
    "combinations.extreme_groups_by_zipcode",
    "feed.refresh_price_matrix",
    "live_feed.price_alerts",
    "market.monthly_price_trend",
    "preparation.fill_from_zipcode_median",
    "preparation.standardized_features",
    "price_drivers.drivers_by_rank",
    "quality.quality_audit",
]


def get_reference_sql(name: str) -> str | None:
    """Return the SQL constant named after the job from its sibling ``_sql`` module, if any."""
    module_name = f"{JOBS[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), JOBS[name].__name__.upper(), None
    )


JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]


class TestUsualLimits:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark):
        """Run the selected comparisons concurrently, since one small job can't use all cores."""

        def compare(name: str, data_dir: str) -> None:
            assert_matches_sql(
                JOBS[name](spark, data_dir), get_reference_sql(name), data_dir
            )

        selected_cases = [
            item.callspec.params for item in request.session.items if item.cls is cls
        ]
        with ThreadPoolExecutor(6) as pool:
            yield {
                (case["name"], case["tables"]): pool.submit(
                    compare, case["name"], request.getfixturevalue(case["tables"])
                )
                for case in selected_cases
            }
            pool.shutdown(cancel_futures=True)

    @pytest.mark.parametrize("tables", DATASET_FIXTURES)
    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_job_matches_reference_sql(self, comparisons, name, tables):
        comparisons[name, tables].result()


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_large_table_code_paths_match_reference_sql(
    spark, awkward_dir, tiny_limits, name
):
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
    )
