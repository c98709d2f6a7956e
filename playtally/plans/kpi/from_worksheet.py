"""Build the KPI table from a single worksheet file and summarize the output of each key rule."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from playtally.operators.rules import get_active_rules
from playtally.plans.kpi.daily import RULE_KEYS, DailyKpi, KpiSettings
from playtally.plans.kpi.loading import build_table
from playtally.sources.feeds import Feeds
from playtally.sources.tables import Table
from playtally.sources.worksheets import read_worksheets


def build_from_worksheet(
    feeds: Feeds, path: str, target: Table, settings: KpiSettings | None = None
) -> DataFrame:
    """Build the table using only the file's rules. A missing column or a missing or invalid rule prevents any write.

    Returns the stored table's totals for each value of each key rule, with the rule's record number in the file.
    """
    rules = read_worksheets(feeds.spark, path).withColumn("sheet_nm", lit(path))
    build_table(
        DailyKpi(feeds.content, rules, replace(settings or KpiSettings(), sheet=path)),
        feeds.detail,
        target,
    )
    measures = ["strms", "duration_min_qty"]
    with_string_keys = target.read().withColumns(
        {key: col(key).cast("string") for key in RULE_KEYS}
    )
    unpivoted = with_string_keys.unpivot(
        measures, list(RULE_KEYS), "filter_name", "rule_value"
    )
    sums = [F.sum(name).alias(name) for name in measures]
    totals = unpivoted.groupBy("filter_name", "rule_value").agg(
        count("*").alias("kpi_rows"), *sums
    )
    records = get_active_rules(rules).select(
        "filter_name", col("sheet_row").alias("record_nbr")
    )
    return totals.join(records, "filter_name").select(
        "filter_name", "rule_value", "record_nbr", "kpi_rows", *measures
    )
