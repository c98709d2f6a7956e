"""Run user-supplied SQL and store the result."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from playtally.sources.catalog_tables import Target


def read_query(
    spark: SparkSession, sql: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run SQL with named parameters: `:name` for a value, or `IDENTIFIER(:name)` for a table.

    Spark binds the values after parsing, which prevents SQL injection.
    """
    return spark.sql(sql, args=dict(parameters or {}))


def materialize(df: DataFrame, target: Target, first: bool) -> None:
    """Create the target on the first write, failing if it already exists, and append on subsequent writes."""
    if first:
        target.create(df)
    elif target.exists():
        target.append(df)
    else:
        raise FileNotFoundError(
            "Only the first call creates the target, and it does not exist yet"
        )


def store_query_result(
    sql: str, parameters: Mapping[str, object], target: Target, call_number: int
) -> None:
    """Run parameterised SQL and store the result. Call 1 creates the target; all other calls append to it."""
    materialize(
        read_query(target.spark, sql, parameters), target, first=call_number == 1
    )
