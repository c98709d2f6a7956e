"""Rule validation and impact analysis to run before activating a worksheet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    inline,
    lit,
    posexplode,
    struct,
)

from playtally.functions.measures import sum_or_zero
from playtally.operators.rules import RuleSheet, load_sheet
from playtally.plans.kpi.classify import (
    KPI_RULES,
    ACTIVE_SHEET,
    STAGES,
    apply_stages,
    source_columns,
    iter_stage_scopes,
)
from playtally.plans.kpi.daily import RULE_KEYS
from playtally.sources.frames import create_small_df


def validate_sheets(
    catalog: DataFrame, sheet_names: Sequence[str], baseline: str = ACTIVE_SHEET
) -> DataFrame:
    """Return a status (`ok`, `missing` or `invalid`) and reason per sheet and KPI rule, without reading fact data.

    Each rule is validated using the baseline's rules for earlier stages, so errors do not cascade.
    """
    spark = catalog.sparkSession
    sheets = {
        name: load_sheet(catalog, name, KPI_RULES) for name in {baseline, *sheet_names}
    }
    results = []
    for stage, scope, _ in iter_stage_scopes(spark, sheets[baseline]):
        for name in sheet_names:
            errors = sheets[name].faults(scope, stage.rules)
            for rule in stage.rules:
                status = (
                    "missing"
                    if rule not in sheets[name].bodies
                    else "invalid" if rule in errors else "ok"
                )
                results.append((name, rule, stage.number, status, errors.get(rule)))
    return create_small_df(
        spark,
        results,
        "sheet_nm string, filter_name string, stage int, status string, message string",
    )


def compare_sheet_classifications(
    enriched: DataFrame, old_sheet: RuleSheet, new_sheet: RuleSheet
) -> DataFrame:
    """Count the rows and streams reclassified by a sheet change, per KPI key, old value and new value.

    Both sheets are applied in one pass: the new sheet's stage 1 output is held in a struct while the old sheet runs.
    """
    first_stage, *later_stages = STAGES

    def result_columns(prefix: str) -> list[Column]:
        values = array(*[col(key).cast("string") for key in RULE_KEYS])
        return [
            values.alias(f"{prefix}_values"),
            col("media_start_cnt").alias(f"{prefix}_strms"),
        ]

    deferred = struct(*source_columns(), *new_sheet.columns(first_stage.rules)).alias(
        "waiting"
    )
    old_input = enriched.select(
        *source_columns(), *old_sheet.columns(first_stage.rules), deferred
    )
    with_old = apply_stages(
        old_input, old_sheet, later_stages, carry=["waiting"]
    ).select(*result_columns("old"), "waiting")
    old_columns = ["old_values", "old_strms"]
    # A generator over the whole row makes Spark codegen emit a separate method per sheet, small enough to compile.
    new_input = with_old.select(inline(array(struct(*old_columns, "waiting.*"))))
    combined = apply_stages(
        new_input, new_sheet, later_stages, carry=old_columns
    ).select(*old_columns, *result_columns("new"))
    return (
        combined.select("*", posexplode("old_values").alias("key", "old_value"))
        .withColumn("new_value", get("new_values", "key"))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .groupBy(
            get(lit(list(RULE_KEYS)), "key").alias("filter_name"),
            "old_value",
            "new_value",
        )
        .agg(
            count("*").alias("row_cnt"),
            *[sum_or_zero(strms).alias(strms) for strms in ("old_strms", "new_strms")],
        )
    )
