"""Check that every query with a SQL equivalent matches its DuckDB result and has a scalable physical plan.

Each query runs on the sample feeds, and on the edge-case (`awkward`) feeds with auto-broadcast disabled to force the
shuffle joins used for large inputs. That run also checks the plans of table and intermediate writes, since they do
most of a query's work.
"""

import re
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import DataFrameWriter

from playtally import crosscheck
from playtally.queries import get_all_queries
from tests.support import assert_matches_sql, get_data_dir, get_physical_plan

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|GlobalLimit|CollectLimit"
)


def with_plan_checks(write_method):
    def checked_write(writer, *args, **kwargs):
        if writer._spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1":
            assert not UNSCALABLE_OPERATOR_PATTERN.search(get_physical_plan(writer._df))
        return write_method(writer, *args, **kwargs)

    return checked_write


def check(spark, name, folder, broadcast):
    session = spark.newSession()
    if not broadcast:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = get_all_queries()[name](session, folder)
    assert not UNSCALABLE_OPERATOR_PATTERN.search(get_physical_plan(result_df))
    assert_matches_sql(result_df, name, folder)


@pytest.fixture(scope="module")
def checks(request, spark, awkward):
    """Run the selected checks concurrently, since single-threaded query planning dominates on small feeds."""
    inputs = {
        "sample": (get_data_dir("sf0.001"), True),
        "awkward": (awkward.location, False),
    }
    selected = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    # The first streaming query would start the callback server, but concurrent queries could race to do so.
    ensure_callback_server_started(spark.sparkContext._gateway)
    pool = ThreadPoolExecutor(max_workers=5)
    patches = {
        name: with_plan_checks(getattr(DataFrameWriter, name))
        for name in ("parquet", "csv", "insertInto")
    }
    with patch.multiple(DataFrameWriter, **patches):
        yield {
            (p["name"], p["feeds"]): pool.submit(
                check, spark, p["name"], *inputs[p["feeds"]]
            )
            for p in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(crosscheck.find_sql_files()))
@pytest.mark.parametrize("feeds", ["sample", "awkward"])
def test_query_matches_reference_sql(checks, feeds, name):
    checks[name, feeds].result()
