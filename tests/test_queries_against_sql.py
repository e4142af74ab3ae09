"""Test that every query expressible in SQL matches its reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support.compare import assert_same_rows

MODULES = "intake formats reshaping filtering custom diffusion exposures stacking streams".split()

# The reference SQL computes sensor positions from angles in radians, accurate to about 1e-9 pixels.
# Near a bright star or a cosmic ray, this error is noticeable in the resampled values.
TOLERANCES = {
    "warp_exposures": 1e-5,
    "warp_lanczos": 1e-4,
    "mosaic_visits": 1e-5,
    "sky_survey_from_tables": 1e-4,
    "sql_survey_depth": 1e-4,
    "psf_matched_sources": 1e-4,
    "band_coadds": 1e-4,
    "multiband_source_catalog": 1e-4,
}


def discover_queries_with_sql():
    for module_name in MODULES:
        query_namespace = vars(import_module(f"lumatile.queries.{module_name}"))
        sql_namespace = vars(import_module(f"lumatile.queries.{module_name}_sql"))
        for name, sql in sql_namespace.items():
            query = query_namespace.get(name.lower())
            if (
                name.isupper()
                and getattr(query, "__module__", None) == query_namespace["__name__"]
            ):
                yield pytest.param(query, sql, id=query.__name__)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, because a single query leaves most cores idle."""
    items = [item for item in request.session.items if item.path == request.path]
    selected_queries = [i.callspec.params["query"] for i in items]
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in dict.fromkeys(selected_queries)
        }


@pytest.mark.parametrize(("query", "sql"), list(discover_queries_with_sql()))
def test_query_matches_reference_sql(results, duck, query, sql):
    expected = duck.sql(sql).to_arrow_table()
    assert_same_rows(
        results[query].result(), expected, TOLERANCES.get(query.__name__, 1e-9)
    )
