"""Classification of clickstream rows using twenty stored rules in four stages.

A rule can reference outputs of earlier stages and a fixed list of source columns, but not outputs of its own stage.
All stages collapse into projections over a single scan.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from playtally.functions.dates import iso_date, local_date
from playtally.operators.catalog import DETAIL_GUID
from playtally.operators.joins import fits_broadcast, hash_lookup_join
from playtally.operators.rules import RuleError, RuleSheet, load_sheet
from playtally.sources.frames import create_empty_df
from playtally.sources.schemas import FEED_SCHEMAS

ACTIVE_SHEET = "clickstream_bq"

# Source columns, grouped by the last stage that can read them. Stage 1 can read every column of both tables.
_COLUMNS_UNTIL_STAGE_4 = (
    "day_dt",
    "video_air_dt_et",
    "length_in_seconds",
    "primary_category_nm",
    "category_level1_nm",
    "video_content_owner_nm",
)
_COLUMNS_UNTIL_STAGE_3 = (
    "video_title",
    "v25_video_title_nm",
    "v31_mpx_reference_guid",
    "v32_video_partner_cd",
    "hb_video_init_cnt",
    "media_start_cnt",
)
_COLUMNS_UNTIL_STAGE_2 = (
    "v1_brand_nm",
    "v9_rsid",
    "v15_user_status_cd",
    "v_behind_paywall_ind",
    "device_os_nm",
    "device_type_nm",
    "mobile_device_nm",
    "duration_sec_qty",
    "ad_duration_sec_qty",
    "reg_cookie",
    "video_series_nm",
)


@dataclass(frozen=True)
class Stage:
    number: int
    rules: tuple[str, ...]
    passes_on: tuple[str, ...]


# Each stage's rule names, as spelled in the worksheets, and its passthrough source columns.
STAGES = (
    Stage(
        1,
        (
            "new_sec_calc",
            "new_ad_sec_calc",
            "region",
            "mvpd_provider",
            "gojivcaca",
            "t_platform",
            "ep_type",
        ),
        _COLUMNS_UNTIL_STAGE_4 + _COLUMNS_UNTIL_STAGE_3 + _COLUMNS_UNTIL_STAGE_2,
    ),
    Stage(
        2,
        (
            "cont_ad_sec",
            "gt10str",
            "caca_partner",
            "vid_form",
            "t_behind_paywall",
            "sub_or_not",
            "t_device",
            "t_series",
            "discard_or_not",
        ),
        _COLUMNS_UNTIL_STAGE_4 + _COLUMNS_UNTIL_STAGE_3,
    ),
    Stage(3, ("media_start_cnt", "t_daypart"), _COLUMNS_UNTIL_STAGE_4),
    Stage(4, ("sea_no", "ent_or_not"), _COLUMNS_UNTIL_STAGE_4),
)
KPI_RULES = tuple(rule for stage in STAGES for rule in stage.rules)
NUMERIC_RULES = ("new_sec_calc", "new_ad_sec_calc", "cont_ad_sec", "media_start_cnt")


def enrich(detail: DataFrame, content: DataFrame) -> DataFrame:
    """Left join clickstream rows (`ms`) to the content catalog (`vc`) on GUID.

    Unmatched rows are kept. Duplicate catalog GUIDs cause join fan-out, which the content join audit measures.
    """
    # Compute the local air date once per catalog row instead of once per playback row.
    with_air_date = content.withColumn(
        "video_air_dt_et", iso_date(local_date("video_air_dt_ut"))
    )
    playback = detail.alias("ms")
    catalog = with_air_date.alias("vc")
    if catalog_fits_broadcast(content):
        # Broadcast explicitly: stage 1 may read extra catalog columns, raising the size estimate by up to a third.
        # Above the threshold, Spark would use a sort-merge join, with all rows of a popular video in one skewed task.
        return playback.join(
            broadcast(catalog),
            playback[DETAIL_GUID] == catalog["src_video_guid"],
            "left",
        )
    return hash_lookup_join(playback, catalog, {DETAIL_GUID: "src_video_guid"}, "left")


def catalog_fits_broadcast(content: DataFrame) -> bool:
    """Return whether the catalog columns passed through the stages are small enough to broadcast."""
    used_columns = {"src_video_guid", "video_air_dt_ut", *STAGES[0].passes_on}
    return fits_broadcast(content.select(*used_columns.intersection(content.columns)))


def source_columns() -> list[Column]:
    """Return the 23 columns of an enriched row that remain available after stage 1."""
    derived = {
        "day_dt": iso_date("day_dt"),
        "device_type_nm": col("ms.device_type_nm"),
        "reg_cookie": col("v69_registration_id_nbr"),
    }
    return [
        derived[name].alias(name) if name in derived else col(name)
        for name in STAGES[0].passes_on
    ]


def _passthrough_columns(stage: Stage) -> list[Column | str]:
    if stage.number == 1:
        return source_columns()
    return [
        *stage.passes_on,
        *(rule for earlier in STAGES[: stage.number - 1] for rule in earlier.rules),
    ]


def apply_stages(
    df: DataFrame,
    sheet: RuleSheet,
    stages: Sequence[Stage] = STAGES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Apply consecutive stages of a validated sheet, passing the `carry` columns through to the output."""
    for stage in stages:
        extra_columns = [column for column in carry if column not in stage.passes_on]
        df = df.select(
            *_passthrough_columns(stage), *extra_columns, *sheet.columns(stage.rules)
        )
    return df


def iter_stage_scopes(
    spark: SparkSession, sheet: RuleSheet
) -> Iterator[tuple[Stage, DataFrame, dict[str, str]]]:
    """Yield each stage, an empty DataFrame with its input schema under this sheet, and its rule validation errors.

    Invalid rules are replaced with nulls so that errors do not cascade to later stages.
    """
    detail, content = (
        create_empty_df(spark, FEED_SCHEMAS[feed])
        for feed in ("video_detail", "video_content")
    )
    scope = detail.alias("ms").join(
        content.alias("vc"), col(DETAIL_GUID) == col("src_video_guid"), "left"
    )
    for stage in STAGES:
        errors = sheet.faults(scope, stage.rules)
        yield stage, scope, errors
        if stage is STAGES[-1]:
            return
        input_df = enrich(detail, content) if stage is STAGES[0] else scope
        null_exprs = {
            rule: "bigint(NULL)" if rule in NUMERIC_RULES else "string(NULL)"
            for rule in errors
        }
        patched_sheet = RuleSheet(sheet.name, {**sheet.bodies, **null_exprs})
        # The alias hides the dropped columns, which Spark would otherwise still resolve in a filter.
        scope = apply_stages(input_df, patched_sheet, [stage]).alias(
            f"_stage_{stage.number}"
        )


def load_kpi_rules(catalog: DataFrame, sheet_name: str = ACTIVE_SHEET) -> RuleSheet:
    """Load a sheet's twenty rules and validate them against their stages before any fact data is read."""
    sheet = load_sheet(catalog, sheet_name, KPI_RULES)
    for stage, _, errors in iter_stage_scopes(catalog.sparkSession, sheet):
        if errors:
            raise RuleError(sheet_name, errors, stage.number)
    return sheet
