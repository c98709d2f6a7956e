"""Edge-case tests for column expressions."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from playtally.functions import dates, measures, text, viewing
from playtally.session import temporary_settings
from playtally.sources.frames import create_small_df


def evaluate(spark, schema, inputs, expression):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        result
        for (result,) in create_small_df(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def assert_expression_results(spark, schema, cases, expression):
    assert evaluate(spark, schema, cases, expression) == list(cases.values())


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_local_date_handles_dst_in_any_session_time_zone(spark, session_zone):
    cases = {
        datetime(2024, 1, 15, 4, 59, 59, 999_999): date(2024, 1, 14),
        datetime(2024, 1, 15, 5): date(2024, 1, 15),
        datetime(2024, 7, 15, 3, 59, 59): date(2024, 7, 14),
        datetime(2024, 7, 15, 4): date(2024, 7, 15),
        datetime(2024, 3, 10, 2, 30): date(2024, 3, 9),
        datetime(2024, 3, 10, 4, 30): date(2024, 3, 9),
        datetime(2024, 11, 3, 4, 30): date(2024, 11, 3),
        datetime(1970, 1, 1): date(1969, 12, 31),
        None: None,
    }
    with temporary_settings(spark, {"spark.sql.session.timeZone": session_zone}):
        assert_expression_results(
            spark, "ts timestamp_ntz", cases, dates.local_date("ts")
        )


def test_try_parse_date_accepts_unpadded_dates_and_returns_null_for_invalid_input(
    spark,
):
    valid = {
        "2024-01-05": date(2024, 1, 5),
        "2024-1-5": date(2024, 1, 5),
        "2024-2-29": date(2024, 2, 29),
    }
    invalid = [
        "2023-2-29",
        "2024-01",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05 00:00",
        "0000-01-01",
        "",
        None,
    ]
    assert_expression_results(
        spark,
        "text string",
        valid | dict.fromkeys(invalid),
        dates.try_parse_date("text"),
    )


def test_parse_date_raises_on_invalid_input(spark):
    assert_expression_results(
        spark,
        "text string",
        {"2024-1-5": date(2024, 1, 5), None: None},
        dates.parse_date("text"),
    )
    with pytest.raises(PySparkException, match="pending"):
        evaluate(spark, "text string", ["pending"], dates.parse_date("text"))


def test_month_ids_shift_across_years(spark):
    cases = {
        (202403, 0): 202403,
        (202403, 3): 202312,
        (202412, 12): 202312,
        (202403, 27): 202112,
        (202311, -3): 202402,
        (202413, 1): None,
        (None, 1): None,
    }
    assert_expression_results(
        spark, "id int, n int", cases, dates.month_id_sub("id", col("n"))
    )


def test_month_id_shift_round_trips(spark):
    cases = {
        (202400 + month, n): 202400 + month
        for month in range(1, 13)
        for n in range(-30, 31)
    }
    assert_expression_results(
        spark,
        "id int, n int",
        cases,
        dates.month_id_sub(dates.month_id_sub("id", col("n")), -col("n")),
    )


def test_month_first_day_returns_null_for_invalid_month_ids(spark):
    cases = {
        202402: date(2024, 2, 1),
        202400: None,
        202413: None,
        2401: None,
        20240101: None,
        -202401: None,
    }
    assert_expression_results(spark, "id int", cases, dates.month_first_day("id"))


def test_next_month_window_is_capped_and_never_inverted(spark):
    cases = {
        (date(2024, 1, 1), date(2024, 12, 31)): (
            date(2024, 2, 1),
            date(2024, 2, 29),
            "2024-02-01",
            "2024-02-29",
        ),
        (date(2024, 1, 31), date(2024, 2, 10)): (
            date(2024, 2, 1),
            date(2024, 2, 10),
            "2024-02-01",
            "2024-02-10",
        ),
        (date(2023, 12, 15), date(2024, 6, 30)): (
            date(2024, 1, 1),
            date(2024, 1, 31),
            "2024-01-01",
            "2024-01-31",
        ),
        (date(2024, 2, 1), date(2024, 2, 10)): None,
    }
    assert_expression_results(
        spark, "day date, last date", cases, dates.next_month_window("day", "last")
    )


def test_timestamp_literal_converts_aware_datetime_to_utc(spark):
    aware_datetime = datetime(2024, 1, 1, 2, tzinfo=timezone(timedelta(hours=9)))
    assert spark.range(1).select(dates.timestamp_literal(aware_datetime)).first()[
        0
    ] == datetime(2023, 12, 31, 17)


def test_time_buckets_round_down_before_unix_epoch(spark):
    cases = {
        datetime(1969, 12, 31, 23, 59): datetime(1969, 12, 31, 23),
        datetime(2024, 1, 1): datetime(2024, 1, 1),
    }
    assert_expression_results(
        spark,
        "ts timestamp_ntz",
        cases,
        dates.from_epoch_micros(dates.time_bucket_start("ts", timedelta(hours=1))),
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(2, 90, 600)], (2, 1.5, 10.0)),
        ([(0, 30, 600)], (0, 0.5, 0.0)),
        ([(None, None, 600)], (None, None, 0.0)),
        ([(1, 60, None)], (1, 1.0, None)),
        ([(1, 60, None), (0, 60, None)], (1, 2.0, 0.0)),
    ],
)
def test_kpi_measures_distinguish_null_from_zero(spark, rows, expected):
    df = create_small_df(spark, rows, "starts bigint, seconds bigint, length bigint")
    agg_exprs = (
        measures.total_streams("starts"),
        measures.total_minutes("seconds"),
        measures.available_minutes("starts", "length"),
    )
    assert df.agg(*agg_exprs).first() == expected


def test_view_qualifies_only_above_threshold(spark):
    cases = {
        (True, 600, None): False,
        (True, 601, None): True,
        (False, 120, 1200): False,
        (False, 120, 1199): True,
        (False, 120, 0): False,
        (False, 120, None): False,
        (False, None, 100): False,
        (False, 2**63 - 1, 2**63 - 1): True,
    }
    schema = "live boolean, seconds bigint, length bigint"
    assert_expression_results(
        spark, schema, cases, viewing.qualified_view("live", "seconds", "length")
    )


def test_normalize_title_changes_only_ascii_case_and_spaces(spark):
    cases = {
        "  Amber   LADDER ": "amber ladder",
        "ÁMBER\tİ": "Ámber\tİ",
        "   ": None,
        None: None,
    }
    assert_expression_results(
        spark, "title string", cases, text.normalize_title("title")
    )


def test_csv_fields_are_parsed_strictly(spark):
    # The lines mapped to None are intentionally malformed.
    cases = {
        "a,,c": ["a", "", "c"],
        '"a,b","""", c\\': ["a,b", '"', " c\\"],
        '"","a\nb",': ["", "a\nb", ""],
        '"' + 'x""' * 50_000 + '",b,c': ['x"' * 50_000, "b", "c"],
        **dict.fromkeys(["a,b", "a,b,c,d", '"a,b,c', 'a"b,b,c', '"a" ,b,c', None]),
    }
    assert_expression_results(
        spark, "line string", cases, text.parse_csv_fields("line", 3)
    )


def test_parse_json_object_requires_single_complete_object(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}', '{"_seal": "x"}']
    # Intentionally invalid inputs.
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "[{}]",
        "{'a': 1}",
        '{"a": NaN}',
        "null",
        "",
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_expression_results(
        spark, "text string", cases, text.parse_json_object("text", ["a"]).isNotNull()
    )


def test_json_values_are_extracted_without_type_coercion(spark):
    value = text.parse_json_object("text", ["a"])["a"]
    int_cases = {
        '{"a": 7}': 7,
        **dict.fromkeys(
            ['{"a": 7.0}', '{"a": "7"}', '{"a": 11}', '{"a": true}', '{"A": 7}']
        ),
    }
    assert_expression_results(
        spark, "text string", int_cases, text.json_integer(value, 0, 10)
    )
    assert_expression_results(
        spark,
        "text string",
        {'{"a": "\\u00e9"}': "é", '{"a": 7}': None},
        text.json_string(value),
    )
