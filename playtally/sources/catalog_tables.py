"""Target tables identified by name in the session catalog rather than by path."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playtally.session import temporary_settings
from playtally.sources.schemas import SchemaError, find_schema_mismatches
from playtally.sources.scratch import discard, materialize
from playtally.sources.tables import Table, partitions_of


@dataclass(frozen=True)
class CatalogTable:
    """A catalog table usable as a load target like `Table`, optionally partitioned by one date or month ID column.

    It needs no marker files. Spark registers new partitions in the catalog only after all their files are written, so
    partial output from an interrupted load is not visible and is overwritten by the next load.
    """

    spark: SparkSession
    name: str
    partition_by: str | None = None

    def __str__(self) -> str:
        return self.name

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def loaded_partitions(self) -> list[str]:
        """Return the sorted partition values from the catalog, excluding trailing empty partitions."""
        if not self.exists():
            return []
        partition_specs = self.spark.sql(
            "SHOW PARTITIONS IDENTIFIER(:name)", {"name": self.name}
        ).collect()
        values = sorted(
            spec.removeprefix(f"{self.partition_by}=") for (spec,) in partition_specs
        )
        if any("=" in value for value in values):
            raise SchemaError(
                f"The table {self.name} is not partitioned by {self.partition_by} alone"
            )
        while (
            values
            and self.read()
            .filter(col(self.partition_by).cast("string") == values[-1])
            .isEmpty()
        ):
            values.pop()
        return values

    def create(self, df: DataFrame) -> None:
        if self.exists():
            raise FileExistsError(f"There is already a table {self.name}")
        self._arranged(df).write.saveAsTable(self.name, partitionBy=self.partition_by)

    def append(self, df: DataFrame) -> None:
        self._prepare(df).write.insertInto(self.name)

    def load(self, df: DataFrame) -> None:
        """Write complete new partitions using dynamic partition overwrite."""
        with temporary_settings(
            df.sparkSession, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        ):
            self._prepare(df).write.insertInto(self.name, overwrite=True)

    def replace(self, df: DataFrame, partitions: Iterable[object] = ()) -> None:
        """Overwrite the partitions present in `df` and truncate any other partitions listed in `partitions`."""
        df = materialize(df)
        self.load(df)
        for value in sorted(
            {str(value) for value in partitions}
            - set(partitions_of(df, self.partition_by))
        ):
            query = f"INSERT OVERWRITE IDENTIFIER(:name) PARTITION ({self.partition_by} = '{value}') TABLE {{rows}}"
            self.spark.sql(
                query,
                {"name": self.name},
                rows=self._prepare(df).drop(self.partition_by).limit(0),
            )
        discard(df)

    def recover(self) -> None:
        """Invalidate cached file listings, since another application may have written to the table."""
        if self.exists():
            self.spark.catalog.refreshTable(self.name)

    def _prepare(self, df: DataFrame) -> DataFrame:
        """Create an empty table if none exists, validate the schema and return `df` in the table's column order."""
        if not self.exists():
            self.create(df.limit(0))
        schema = self.read().schema
        if mismatches := find_schema_mismatches(df.schema, schema):
            raise SchemaError(
                f"The rows do not fit the table {self.name}: {'; '.join(mismatches)}"
            )
        return self._arranged(df.select(*schema.names))

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", self.partition_by) if self.partition_by else df


Target = Table | CatalogTable
