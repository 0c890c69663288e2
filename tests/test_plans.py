"""Compare each pipeline with its reference SQL on sample tables that include edge-case rows."""

import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pyarrow.parquet as pq
import pytest

from curbline import plans
from curbline.dataset import TABLES
from tests.compare import assert_same_table, physical_plan, run_sql


def _discover_runs_with_sql() -> dict:
    """Map run names to (function, SQL) pairs from ``plans.<module>`` and ``plans.<module>_sql``."""
    modules = {module.name for module in pkgutil.iter_modules(plans.__path__)}
    runs = {}
    for name in sorted(name for name in modules if f"{name}_sql" in modules):
        functions, statements = (
            vars(import_module(f"{plans.__name__}.{name}{suffix}"))
            for suffix in ("", "_sql")
        )
        runs |= {
            run_name: (function, statements[run_name.upper()])
            for run_name, function in functions.items()
            if run_name.islower() and run_name.upper() in statements
        }
    return runs


RUNS = _discover_runs_with_sql()


def check(spark, name, data_dir):
    run_pipeline, reference_sql = RUNS[name]
    result_df = run_pipeline(spark, data_dir)
    plan = physical_plan(result_df)
    assert not any(
        slow_op in plan for slow_op in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )
    assert_same_table(result_df.toArrow(), run_sql(reference_sql, data_dir))


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        schema = pq.read_table(f"{small_dir}/{name}.parquet").schema
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_run_equals_its_sql
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(check, spark, name, odd_dir) for name in selected_names
        }


@pytest.mark.parametrize("name", RUNS)
def test_run_equals_its_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "geocode_table_with_status",
        "geocode_table_from_replies",
        "address_quality_flags",
        "address_changes_merge",
        "unknown_streets_top",
        "street_pieces",
    ],
)
def test_salting_and_shuffle_joins_preserve_results(spark, odd_dir, name):
    check(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "geocode_table_typed",
        "geocode_cache_reuse",
        "county_rollup",
        "score_threshold_sweep",
        "stream_reply_health",
    ],
)
def test_empty_input_returns_full_schema_and_totals(spark, empty_dir, name):
    check(spark, name, empty_dir)
