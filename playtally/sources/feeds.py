"""Readers that load the input feeds with their declared schemas."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.sources.folders import Folder
from playtally.sources.schemas import (
    FEED_SCHEMAS,
    SchemaError,
    enforce_schema,
    find_schema_mismatches,
)
from playtally.sources.worksheets import read_worksheets

DATABASE_PREFIX = "database:"


@dataclass(frozen=True)
class Feeds:
    """Reads the input tables at one location.

    `location` is either a directory containing `<feed>.parquet` for each feed, as a file or a partitioned directory,
    or `database:<name>` for tables named after the feeds in any catalog available to the session. If `worksheets`
    points to CSV files exported from a spreadsheet, the rules are read from there instead.
    """

    spark: SparkSession
    location: str
    worksheets: str | None = None

    def read(self, feed: str) -> DataFrame:
        """Read the feed's declared columns. Raises `SchemaError` listing any missing columns or type mismatches."""
        if self.location.startswith(DATABASE_PREFIX):
            return enforce_schema(self.as_stored(feed), feed)
        return enforce_schema(
            _read_validated_parquet(self.spark, feed, self._path(feed)), feed
        )

    def as_stored(self, feed: str) -> DataFrame:
        """Read the feed with its stored schema, for validation against the declared schema."""
        if self.location.startswith(DATABASE_PREFIX):
            return self.spark.table(
                f"{self.location.removeprefix(DATABASE_PREFIX)}.{feed}"
            )
        return self.spark.read.parquet(self._path(feed))

    def _path(self, feed: str) -> str:
        return f"{self.location}/{feed}.parquet"

    @property
    def detail(self) -> DataFrame:
        """The clickstream, with one dated row per view."""
        return self.read("video_detail")

    @property
    def content(self) -> DataFrame:
        """The video catalog, which may have multiple rows per GUID."""
        return self.read("video_content")

    @property
    def events(self) -> DataFrame:
        """Player events, which may include duplicate deliveries."""
        return self.read("player_events")

    @property
    def archive(self) -> DataFrame:
        """Dated snapshots of the site networks."""
        return self.read("networks_archive")

    @property
    def rules(self) -> DataFrame:
        """The business rule worksheets."""
        return (
            read_worksheets(self.spark, self.worksheets)
            if self.worksheets
            else self.read("rule_sheet")
        )


def read_feed_stream(
    spark: SparkSession,
    feed: str,
    input_dir: str,
    files_per_batch: int | None = None,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Stream the Parquet files arriving in `input_dir`, selecting `columns` from the feed's declared schema.

    Raises `SchemaError` if the existing files are missing any of those columns.
    """
    _read_validated_parquet(spark, feed, input_dir, columns)
    reader = spark.readStream.schema(FEED_SCHEMAS[feed])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir).select(*columns)


def _read_validated_parquet(
    spark: SparkSession, feed: str, path: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Read Parquet files and validate them against the declared schema, since Spark reads missing columns as null.

    Only the first and last files are checked. In a date-partitioned feed, these are from the oldest and newest days.
    """
    df = spark.read.schema(FEED_SCHEMAS[feed]).parquet(path).select(*columns)
    files = sorted(map(unquote, df.inputFiles()))
    for file in {*files[:1], *files[-1:]}:
        expected_schema = StructType(
            [field for field in df.schema if f"/{field.name}=" not in file]
        )
        file_schema = _read_file_schema(spark, file, Folder(spark, file).version())
        if mismatches := find_schema_mismatches(
            file_schema, expected_schema, allow_extra=True
        ):
            raise SchemaError(f"{feed}: {'; '.join(mismatches)} in {file}")
    return df


@lru_cache(maxsize=256)
def _read_file_schema(
    spark: SparkSession, file: str, version: tuple[int, int]
) -> StructType:
    """Return a Parquet file's schema, cached per file version because reading it triggers a Spark job."""
    return spark.read.parquet(file).schema
