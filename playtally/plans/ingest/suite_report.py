"""Ingest the analytics vendor's report, where later deliveries restate earlier metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit

from playtally.functions.dates import month_id, try_parse_date, utc_month_id
from playtally.operators.duplicates import latest_per_key
from playtally.sources.tables import Table

_KEYS = ("day_dt", "rsid", "video_title_nm")
_ORDER_COLUMNS = ("delivered_ts", "report_row_id")
_COLUMNS = (*_KEYS, "report_row_id", "video_views", "seconds_viewed", "delivered_ts")


def get_latest_metrics(report_df: DataFrame) -> DataFrame:
    """Parse the report date into `day_dt`, drop invalid dates and return the latest row per day, suite and title."""
    valid_df = report_df.withColumn("day_dt", try_parse_date("report_dt")).filter(
        isnotnull("day_dt")
    )
    return latest_per_key(valid_df, _KEYS, _ORDER_COLUMNS)


class SuiteFigures:
    """Table of the latest vendor metrics. Upserts are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.table = Table(spark, f"{base_path}/figures", "month_id")
        self.quarantine = Table(spark, f"{base_path}/quarantine", "delivered_month_id")

    def upsert(self, batch_df: DataFrame) -> None:
        """Merge a batch into the affected month partitions, quarantining rows without a valid date."""
        rejected_df = batch_df.filter(isnull(try_parse_date("report_dt")))
        quarantine_cols = {
            "reason": lit("bad_date"),
            "delivered_month_id": utc_month_id("delivered_ts"),
        }
        self.quarantine.append_new(
            rejected_df.withColumns(quarantine_cols), ["report_row_id"]
        )
        changes_df = get_latest_metrics(batch_df).select(
            *_COLUMNS, month_id("day_dt").alias("month_id")
        )
        self.table.merge(
            changes_df,
            lambda existing_df, new_df: latest_per_key(
                existing_df.unionByName(new_df), _KEYS, _ORDER_COLUMNS
            ),
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*_COLUMNS)
