"""Test helpers for building small inputs and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally import crosscheck
from playtally.sources.frames import create_small_df
from playtally.sources.schemas import FEED_SCHEMAS
from playtally.sources.tables import Table

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def feed(
    spark: SparkSession, name: str, rows: Iterable[Mapping], **defaults: object
) -> DataFrame:
    """Build a feed DataFrame from dictionaries, filling unspecified columns with null."""
    schema = StructType.fromDDL(FEED_SCHEMAS[name])
    rows = [{**defaults, **row} for row in rows]
    assert all(set(row) <= set(schema.names) for row in rows)
    return create_small_df(
        spark, [[row.get(column) for column in schema.names] for row in rows], schema
    )


def write_feeds(data_dir: Path, feeds: Mapping[str, list[dict]]) -> str:
    """Write every feed as Parquet and return the directory. Omitted feeds are written as empty tables."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in FEED_SCHEMAS.items():
        table = pa.Table.from_pylist(
            feeds.get(name, []), to_arrow_schema(StructType.fromDDL(ddl))
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_stored_rules() -> list[dict]:
    return pq.read_table(f"{get_data_dir('sf0.001')}/rule_sheet.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in FEED_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return rows as tuples in a deterministic order, comparing floating-point values last."""

    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual, expected = (
        collect_sorted_rows(data) if isinstance(data, DataFrame) else sort_rows(data)
        for data in (actual, expected)
    )

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _build_crosscheck_sql(query: str, data_dir: str) -> str:
    return crosscheck.render_sql(
        query, pq.read_table(f"{data_dir}/rule_sheet.parquet").to_pylist()
    )


def run_crosscheck_sql(query: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(_build_crosscheck_sql(query, data_dir)).fetchall()


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the result's column names, types and rows match those of the query's cross-check SQL."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(_build_crosscheck_sql(query, data_dir))
        columns = [(name, DUCKDB_TYPES[dtype]) for name, dtype in result.dtypes]
        assert columns == list(
            zip(expected.columns, map(str, expected.types))
        ), f"columns are {columns}"
        assert_same_rows(result, expected.fetchall())


def solve_exact_pagerank(nodes: Iterable, transitions: Mapping[tuple, int]) -> dict:
    """Compute exact PageRank by solving its linear system."""
    node_index = {node: index for index, node in enumerate(nodes)}
    counts = np.zeros((len(node_index), len(node_index)))
    for (source, target), count in transitions.items():
        counts[node_index[target], node_index[source]] = count
    weights = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * counts / counts.sum(axis=0).clip(1),
        np.ones(len(node_index)),
    )
    return dict(zip(node_index, weights / weights.sum()))


def list_data_files(directory: str) -> set[Path]:
    """List Parquet files recursively. Every write uses new file names, so an unchanged set means no rewrite."""
    return set(Path(directory).rglob("*.parquet"))


@contextmanager
def stopped_write(
    keep: str, table: str = "", raises: type[Exception] = InterruptedError
) -> Iterator[None]:
    """Interrupt a write to the table whose path ends with `table`, after writing only the rows matching `keep`."""
    original_write = Table._write

    def write_partial_then_fail(self: Table, rows: DataFrame, mode: str) -> None:
        if not self.path.endswith(table):
            return original_write(self, rows, mode)
        original_write(self, rows.where(keep), mode)
        raise InterruptedError("stopped by the test")

    with patch.object(Table, "_write", write_partial_then_fail), pytest.raises(
        raises, match="stopped by the test"
    ):
        yield


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the block."""
    plans = []
    original_write = ClassicFrame.write.fget

    def record_plan(df: DataFrame) -> DataFrameWriter:
        plans.append(get_physical_plan(df))
        return original_write(df)

    with patch.object(ClassicFrame, "write", property(record_plan)):
        yield plans


def get_input_rows_by_stage(spark: SparkSession) -> Counter[int]:
    """Count the rows each recent stage has read from files. Subtract an earlier snapshot to isolate later stages."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
    stages = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)
    return Counter({stage.stageId(): stage.inputRecords() for stage in stages})


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan: the initial plan before execution, or the final adaptive plan afterwards."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
