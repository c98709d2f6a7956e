"""Ingest syndication partners' usage statements, which arrive as raw CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnull, lit, nullif, when

from playtally.functions.columns import prevent_inlining
from playtally.functions.dates import try_parse_date, utc_month_id
from playtally.functions.text import parse_csv_fields
from playtally.sources.scratch import persisted
from playtally.sources.tables import Table

ACCEPTED = "ok"

_FIELD_COUNT = 5
_COUNT_PATTERN = r"\A[0-9]{1,12}\z"
_VALUE_COLUMNS = ("day_dt", "video_guid", "title", "strms", "seconds")


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate non-header lines, adding a `status` and five typed columns that are null unless it is `ok`.

    Lines are parsed independently, so an unclosed quote invalidates only that line and not the rest of the file.
    """
    fields = prevent_inlining(parse_csv_fields("line_txt", _FIELD_COUNT))
    parsed_df = lines_df.filter(col("line_nbr") != 1).withColumn("fields", fields)
    day, guid, title, streams, seconds = (
        get("fields", index) for index in range(_FIELD_COUNT)
    )
    status = (
        when(isnull("fields"), "malformed")
        .when(isnull(try_parse_date(day)), "bad_date")
        .when(guid == "", "no_guid")
        .when(
            ~(streams.rlike(_COUNT_PATTERN) & seconds.rlike(_COUNT_PATTERN)),
            "bad_number",
        )
        .otherwise(ACCEPTED)
    )
    typed_fields = (
        try_parse_date(day),
        guid,
        nullif(title, lit("")),
        streams.try_cast("bigint"),
        seconds.try_cast("bigint"),
    )
    value_cols = [
        when(col("status") == ACCEPTED, value).alias(name)
        for name, value in zip(_VALUE_COLUMNS, typed_fields)
    ]
    return parsed_df.withColumn("status", prevent_inlining(status)).select(
        *lines_df.columns, "status", *value_cols
    )


class Statements:
    """A typed table of accepted lines and a quarantine table with each rejected line's location, raw text and reason."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.accepted = Table(spark, f"{base_path}/accepted", "received_month_id")
        self.quarantine = Table(spark, f"{base_path}/quarantine", "received_month_id")

    def ingest(self, lines_df: DataFrame) -> None:
        """Validate and append lines, skipping any that are already stored."""
        validated_df = validate_lines(lines_df).withColumn(
            "received_month_id", utc_month_id("received_ts")
        )
        is_accepted = col("status") == ACCEPTED
        with persisted(validated_df):
            self.accepted.append_new(
                validated_df.filter(is_accepted).drop("line_txt"), ["line_id"]
            )
            self.quarantine.append_new(
                validated_df.filter(~is_accepted).drop(*_VALUE_COLUMNS), ["line_id"]
            )

    def read(self) -> DataFrame:
        """Return the union of accepted and quarantined lines. Each line is in exactly one of the two tables."""
        combined_df = self.accepted.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return combined_df.select("line_id", "partner_cd", "status", *_VALUE_COLUMNS)
