"""Tests for rule lookup, per-stage validation and evaluation."""

from datetime import date

import pytest

from playtally.operators.filters import Exclusions, exclude_like, exclude_values
from playtally.operators.rules import RuleError, apply_rules, load_sheet
from playtally.plans.kpi.classify import KPI_RULES, ACTIVE_SHEET, load_kpi_rules
from playtally.plans.kpi.daily import DailyKpi, KpiSettings
from playtally.plans.kpi.queries import rule_validation
from playtally.plans.kpi.rule_review import (
    compare_sheet_classifications,
    validate_sheets,
)
from playtally.plans.steps.classification import rule_catalog_scan
from playtally.sources.frames import create_small_df
from tests.support import get_data_dir, feed, collect_sorted_rows, read_stored_rules


def make_catalog_with_rules(spark, **overrides):
    """Return the stored rule catalog with the given rules prepended to the active sheet."""
    override_rows = [
        {
            "sheet_nm": ACTIVE_SHEET,
            "sheet_row": -index,
            "filter_name": name,
            "filter_value": body,
        }
        for index, (name, body) in enumerate(overrides.items())
    ]
    return feed(spark, "rule_sheet", read_stored_rules() + override_rows)


def test_rule_lookup_uses_first_exact_name_match(spark):
    rows = [
        ("a", 9, "x", "9"),
        ("a", 3, "x", "3"),
        ("a", 1, "X", "1"),
        ("a", 2, "x ", "2"),
        ("b", 0, "x", "0"),
    ]
    catalog_df = create_small_df(
        spark,
        rows,
        "sheet_nm string, sheet_row int, filter_name string, filter_value string",
    )
    sheet = load_sheet(catalog_df, "a", ["x", "absent"])
    assert collect_sorted_rows(
        apply_rules(spark.range(1), sheet, ["x"], keep=["id"])
    ) == [(0, 3)]
    with pytest.raises(RuleError, match="'absent'"):
        sheet.body("absent")


@pytest.mark.parametrize(
    ("rule", "stage", "body"),
    [
        ("region", 1, ""),
        ("region", 1, "CASE WHEN"),
        ("region", 1, "'a', 'b'"),
        ("region", 1, "*"),
        ("region", 1, "no_such_function(v9_rsid)"),
        ("region", 1, "device_type_nm"),
        ("region", 1, "new_sec_calc"),
        ("region", 1, "video_air_dt_et"),
        ("t_device", 2, "ms.device_type_nm"),
        ("t_device", 2, "visitor_id"),
        ("t_device", 2, "max(device_os_nm)"),
        ("t_device", 2, "(SELECT 'phone')"),
        ("t_daypart", 3, "v1_brand_nm"),
        ("t_daypart", 3, "explode(array('a', 'b'))"),
        ("sea_no", 4, "video_title"),
        ("sea_no", 4, "rank() OVER (ORDER BY day_dt)"),
    ],
)
def test_invalid_rule_error_reports_rule_and_stage(spark, rule, stage, body):
    with pytest.raises(RuleError, match=f"stage {stage}: rule '{rule}'") as exc_info:
        load_kpi_rules(make_catalog_with_rules(spark, **{rule: body}))
    assert list(exc_info.value.faults) == [rule]


def test_validation_reports_exactly_the_draft_sheet_errors(spark):
    results = rule_validation(spark, get_data_dir("sf0.001")).collect()
    invalid_rules = "new_ad_sec_calc mvpd_provider t_platform vid_form t_device t_series discard_or_not t_daypart sea_no"
    expected = {("draft", rule, "invalid") for rule in invalid_rules.split()} | {
        ("draft", "ent_or_not", "missing")
    }
    assert len(results) == 3 * len(KPI_RULES)
    assert {
        (row.sheet_nm, row.filter_name, row.status)
        for row in results
        if row.status != "ok"
    } == expected
    assert all((row.message is None) == (row.status == "ok") for row in results)


def test_active_sheet_error_does_not_cascade_to_other_rules(spark):
    results_df = validate_sheets(
        make_catalog_with_rules(spark, new_sec_calc="("), [ACTIVE_SHEET]
    )
    assert collect_sorted_rows(results_df.filter("status != 'ok'"), "filter_name") == [
        ("new_sec_calc",)
    ]


def test_rules_read_start_count_and_day_from_their_stage_input(spark):
    catalog_df = make_catalog_with_rules(
        spark,
        region="typeof(day_dt)",
        t_device="typeof(day_dt) -- a comment may end a rule",
        media_start_cnt="media_start_cnt * 10",
        t_daypart="string(media_start_cnt)",
        sea_no="string(media_start_cnt)",
    )
    detail_df = feed(
        spark, "video_detail", [{"day_dt": date(2024, 1, 1), "media_start_cnt": 2}]
    )
    summary_df = DailyKpi(feed(spark, "video_content", []), catalog_df).summary(
        detail_df
    )
    assert collect_sorted_rows(
        summary_df, "region", "t_device", "t_daypart", "sea_no", "strms"
    ) == [("date", "string", "2", "20", 20)]


def test_duplicate_guids_fan_out_and_null_guids_do_not_match(spark):
    content_df = feed(
        spark,
        "video_content",
        [{"src_video_guid": guid} for guid in ("a", "a", None)],
        video_series_nm="S",
    )
    detail_rows = [{"v31_mpx_reference_guid": guid} for guid in ("a", "b", None)]
    detail_df = feed(
        spark, "video_detail", detail_rows, day_dt=date(2024, 1, 1), media_start_cnt=1
    )
    summary_df = DailyKpi(
        content_df, make_catalog_with_rules(spark, discard_or_not="'discard'")
    ).summary(detail_df)
    assert collect_sorted_rows(summary_df, "t_series", "strms") == [
        ("S", 2),
        ("unmatched", 2),
    ]


def test_identical_sheets_produce_no_classification_changes(awkward):
    kpi = DailyKpi.of(awkward)
    assert compare_sheet_classifications(
        kpi.enriched(awkward.detail), kpi.sheet, kpi.sheet
    ).isEmpty()


def test_all_dated_rows_are_counted_without_exclusions(awkward):
    kpi = DailyKpi.of(
        awkward, KpiSettings(start=date(2000, 1, 1), exclusions=Exclusions([], [], {}))
    )
    assert (
        kpi.counted(awkward.detail).count()
        == awkward.detail.filter("day_dt IS NOT NULL").count()
    )


@pytest.mark.parametrize(
    ("listed", "kept"), [(["-"], {None, "", "null"}), (["-", "null"], {""})]
)
def test_exclude_values_drops_nulls_only_when_listed(spark, listed, kept):
    df = create_small_df(spark, [(None,), ("",), ("-",), ("null",)], "code string")
    assert {code for (code,) in exclude_values(df, "code", listed).collect()} == kept


def test_exclude_like_supports_wildcards_and_escapes(spark):
    excluded_brands = {"news_site_us", "newsXsiteYus", "my_sports_site_us", "100%"}
    expected_brands = {"my_news_site_us", "NEWS_site_us", "news_site", "1000", None}
    df = create_small_df(
        spark, [(brand,) for brand in excluded_brands | expected_brands], "brand string"
    )
    filtered_df = exclude_like(df, "brand", ["news_site_%", "%sports_site_%", "100\\%"])
    assert {brand for (brand,) in filtered_df.collect()} == expected_brands


def test_csv_rules_have_same_coverage_as_stored_rules(spark, awkward):
    report = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(rule_catalog_scan(spark, awkward.location))
    }
    classified_rows = DailyKpi.of(awkward).classified(awkward.detail).collect()
    for rule in KPI_RULES:
        assert report[ACTIVE_SHEET, rule] == (
            len(classified_rows),
            sum(row[rule] is None for row in classified_rows),
        )
    titles = [
        title
        for (title,) in collect_sorted_rows(
            awkward.read("suite_report"), "video_title_nm"
        )
    ]
    assert report["om", "t_title"] == (
        len(titles),
        sum(title in (None, "", "::unspecified::") for title in titles),
    )
    assert len(report) == 2 * len(KPI_RULES) + 4 + 2
