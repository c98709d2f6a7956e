"""Declared schemas of the input feeds. All timestamps are in UTC."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

FEED_SCHEMAS = {
    "video_detail": """
        day_dt date, v1_brand_nm string, v9_rsid string, v15_user_status_cd string,
        v25_video_title_nm string, v31_mpx_reference_guid string, v32_video_partner_cd string,
        v69_registration_id_nbr string, v_behind_paywall_ind string, device_os_nm string,
        device_type_nm string, mobile_device_nm string, media_start_cnt bigint, hb_video_init_cnt bigint,
        duration_sec_qty bigint, ad_duration_sec_qty bigint, visitor_id bigint, network_id bigint,
        geo_country_cd string, load_ts timestamp_ntz
    """,
    "video_content": """
        content_id bigint, src_video_guid string, length_in_seconds bigint, primary_category_nm string,
        category_level1_nm string, video_series_nm string, video_content_owner_nm string,
        device_type_nm string, video_air_dt_ut timestamp_ntz, video_title string, season_nbr int,
        episode_nbr int, parent_video_guid string
    """,
    "content_changes": """
        change_id bigint, src_video_guid string, change_type string, change_ts timestamp_ntz,
        length_in_seconds bigint, primary_category_nm string, video_series_nm string, video_title string
    """,
    "player_events": """
        event_id bigint, playback_id bigint, visitor_id bigint, video_guid string, event_type string,
        event_ts timestamp_ntz, received_ts timestamp_ntz, playhead_sec bigint, watched_sec bigint,
        ad_slot int, device_type_nm string, props string
    """,
    "suite_report": """
        report_row_id bigint, report_dt string, rsid string, video_title_nm string, video_views bigint,
        seconds_viewed bigint, delivered_ts timestamp_ntz
    """,
    "partner_lines": """
        line_id bigint, partner_cd string, file_nm string, line_nbr int, line_txt string,
        received_ts timestamp_ntz
    """,
    "series_goals": "goal_id bigint, month_id int, video_series_nm string, goal_strms bigint",
    "networks_archive": """
        archive_id bigint, effective_date string, network_id bigint, network_nm string,
        parent_network_id bigint, business_unit_nm string
    """,
    "rule_sheet": "sheet_nm string, sheet_row int, filter_name string, filter_value string",
}


class SchemaError(ValueError):
    """Raised when data does not match the schema that a job or table expects."""


def find_schema_mismatches(
    actual: StructType, expected: StructType, *, allow_extra: bool = False
) -> list[str]:
    """Return a message for each column name or type mismatch, ignoring column order and nullability."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = []
    for field in expected:
        expected_type = field.dataType.simpleString()
        actual_type = actual_types.pop(field.name, None)
        if actual_type is None:
            mismatches.append(f"{field.name} is missing")
        elif actual_type != expected_type:
            mismatches.append(f"{field.name} is {actual_type}, not {expected_type}")
    return (
        mismatches
        if allow_extra
        else mismatches + [f"{name} is not expected" for name in actual_types]
    )


def enforce_schema(df: DataFrame, feed: str) -> DataFrame:
    """Select the feed's declared columns from `df`. Raises `SchemaError` on a missing column or type mismatch."""
    expected_schema = StructType.fromDDL(FEED_SCHEMAS[feed])
    if mismatches := find_schema_mismatches(
        df.schema, expected_schema, allow_extra=True
    ):
        raise SchemaError(f"{feed}: {'; '.join(mismatches)}")
    return (
        df if df.columns == expected_schema.names else df.select(*expected_schema.names)
    )
