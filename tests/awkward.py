"""Small synthetic test feeds with a high rate of edge cases and bad data.

Values are sampled from short lists, so ties, duplicate keys and boundary values are common. Every nullable column
contains nulls, and the keys are skewed: one visitor, video, playback and account each hold about a third of the rows.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import read_stored_rules

GUIDS = [f"g{i}" for i in range(40)] + ["", "G1", "unknown"]
SERIES = [
    "Alpha",
    "alpha",
    "Beta, Inc.",
    ' "Gamma" ',
    "",
    "Δέλτα",
    "灯台",
    "🎬 Reel",
    "～ wave",
]
# Titles with deliberate typos and irregular whitespace.
TITLES = [
    *(
        "Amber Ladder",
        "amber  ladder ",
        "Amber Ladde",
        "Amber Laddder",
        "Ember Ladder",
        "Amber Ladder 2",
    ),
    *(
        "Ámber Ladder",
        "ámber Ladder",
        "Take 🎬",
        "Take 🎥",
        "Take",
        "a",
        "b",
        "ab",
        "ba",
        "",
        "  ",
    ),
    *(
        'Say "when", again',
        "back\\slash\\",
        "two\nlines",
        "two\r\nlines",
        "\ttab",
        "#hash",
        "\\N",
        "null",
    ),
    *("long " * 60 + "end", "long " * 30 + "lung " + "long " * 29 + "end"),
]
TEXT_DATES = [
    *(
        "2023-01-15",
        "2023-1-15",
        "2023-03-01",
        "2023-9-1",
        "2023-10-01",
        "2024-02-29",
        "2024-6-9",
        "2024-06-10",
    ),
    *(
        "2023-02-29",
        "2024-13-01",
        " 2024-01-01",
        "2024-01-01\n",
        "2024-01-01T00",
        "24-01-01",
        "２０２４-01-01",
        "",
    ),
]
DAYS = [
    start + timedelta(days=offset)
    for start in (
        date(2022, 12, 28),
        date(2023, 2, 25),
        date(2023, 6, 1),
        date(2023, 12, 28),
        date(2024, 2, 25),
    )
    for offset in (0, 1, 3, 4, 5, 7, 8, 28, 29, 35, 36)
] + [date(2024, 5, 28) + timedelta(days=offset) for offset in range(37)]
# UTC and New York midnights, both DST transitions, and month and year boundaries.
TIMESTAMPS = [
    datetime(2023, 1, 1, 5),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 5, 6),
    datetime(2024, 1, 1),
    datetime(2024, 3, 10, 7),
    datetime(2024, 6, 1),
    datetime(2024, 6, 1, 4),
    datetime(2024, 6, 15, 4),
]
# A mix of valid and deliberately malformed payloads.
PAYLOADS = [
    *(
        '{"cdn":"a","bitrate_kbps":800}',
        '{"cdn":"b","buffer_ms":400}',
        ' {"cdn":"","buffer_ms":0} ',
        "{}",
    ),
    *(
        '{"cdn":"a","error":{"code":"x"}}',
        '{"cdn":"a","error":{"code":"X","trace":"}"}}',
        '{"error":{"code":7}}',
    ),
    *(
        '{"cdn":5,"buffer_ms":"400"}',
        '{"CDN":"a","buffer_ms":4.0,"bitrate_kbps":1e3}',
        '{"cdn":null,"error":"x"}',
    ),
    *(
        '{"cdn":"a","buffer_ms":-1,"bitrate_kbps":1000000001}',
        '{"cdn":"b","bitrate_kbps":1000000000}',
    ),
    *(
        '{"cdn":"a"',
        '{"cdn":"a"} x',
        '{"cdn":"a"}]',
        '{"cdn":"a"},{}',
        '[{"cdn":"a"}]',
        "{'cdn':'a'}",
    ),
    *("null", "", "7", '"text"', "[]"),
]


class _RandomSampler(random.Random):
    def pick(self, values, hot: bool = False, nulls: float = 0.06):
        if self.random() < nulls:
            return None
        return values[0] if hot and self.random() < 1 / 3 else self.choice(values)

    def moment(self, nulls: float = 0.04) -> datetime | None:
        if self.random() < nulls:
            return None
        seconds = self.choice(
            [0, 0, 1, 60, 120, 121, 300, 600, 1800, 7200]
        ) * self.choice([-2, -1, 0, 1, 1, 2])
        return self.choice(TIMESTAMPS) + timedelta(
            seconds=seconds, microseconds=self.choice([0, 0, 0, 1, 999_999])
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * (len(rows) // 8)
        self.shuffle(rows)
        return rows


def generate_edge_case_feeds(seed: int) -> dict[str, list[dict]]:
    rng = _RandomSampler(seed)
    return {
        "video_detail": rng.with_copies([_make_viewing(rng) for _ in range(2500)]),
        "video_content": [
            _make_video(rng, key) for key in rng.sample(range(-50, 50), 80)
        ],
        "content_changes": rng.with_copies(
            [_make_change(rng, key) for key in range(120)]
        ),
        "player_events": rng.with_copies(
            [_make_event(rng, key) for key in rng.sample(range(9000), 3000)]
        ),
        "suite_report": [_make_report_row(rng, key) for key in range(300)],
        "partner_lines": [_make_statement_line(rng, key) for key in range(500)],
        "series_goals": [_make_goal(rng, key) for key in range(150)],
        "networks_archive": [_make_network(rng, key) for key in range(250)],
        "rule_sheet": read_stored_rules(),
    }


def _make_viewing(rng: _RandomSampler) -> dict:
    day = rng.pick(DAYS)
    load_date = datetime.fromordinal(
        (day or DAYS[0]).toordinal() + rng.choice([1, 1, 1, 1, 0, -2, 4, 40])
    )
    visitor_id = rng.pick(range(-3, 60), hot=True)
    shared_accounts = [
        f"a{(visitor_id or 0) // 2 + offset}" for offset in (0, 0, 0, 0, 0, 0, 0, 1)
    ]
    return {
        "day_dt": day,
        "v1_brand_nm": rng.pick(
            [
                "main",
                "kids",
                "",
                " main",
                "news_site",
                "newsXsiteYus",
                "a\nsports_site_b",
            ],
            True,
        ),
        "v9_rsid": rng.pick(
            ["suite_us", "suite_intl", "suite_blocked", "SUITE_BLOCKED", ""], hot=True
        ),
        "v15_user_status_cd": rng.pick(
            ["registered", "subscriber", "anonymous", "Subscriber", "mvpd:x", ""], True
        ),
        "v25_video_title_nm": rng.pick(TITLES),
        "v31_mpx_reference_guid": rng.pick([*GUIDS, "stray", "lost"], hot=True),
        "v32_video_partner_cd": rng.pick(
            ["direct", "p|syn", "q|syn", "affiliate", "-", "", "null"], hot=True
        ),
        "v69_registration_id_nbr": rng.pick([*shared_accounts, "", "0"], nulls=0.3),
        "v_behind_paywall_ind": rng.pick(["Y", "N", "true"]),
        "device_os_nm": rng.pick(["os"]),
        "device_type_nm": rng.pick(["Mobile", "Desktop", "OTT", "Console", "mobile"]),
        "mobile_device_nm": rng.pick(["Phone"], nulls=0.6),
        "media_start_cnt": rng.pick([1, 0, 2, -1, 101], hot=True),
        "hb_video_init_cnt": rng.pick([0, 1, 3, -1], hot=True),
        "duration_sec_qty": rng.pick(
            [60, 0, -5, 61, 120, 600, 601, 86_400, 86_401, 2**32]
        ),
        "ad_duration_sec_qty": rng.pick([0, 15, -15, 65_535], hot=True),
        "visitor_id": visitor_id,
        "network_id": rng.pick(range(14), hot=True),
        "geo_country_cd": rng.pick(["US", "us", "AU"]),
        "load_ts": load_date + timedelta(hours=rng.choice([0, 7, 12])),
    }


def _make_video(rng: _RandomSampler, key: int) -> dict:
    return {
        "content_id": key,
        "src_video_guid": rng.pick(GUIDS),
        "length_in_seconds": rng.pick([600, 1200, 1199, 7, 0, -1, 2**40]),
        "primary_category_nm": rng.pick(
            ["Full Episodes"] * 4 + ["Clips", "Live", "Live", "live"], hot=True
        ),
        "category_level1_nm": rng.pick(
            ["Late Night", "Primetime", "Daytime", "Kids", "News", "Sports", ""], True
        ),
        "video_series_nm": rng.pick(SERIES, hot=True),
        "video_content_owner_nm": rng.pick(["Entertainment", "News"]),
        "device_type_nm": rng.pick(["any", "Desktop"]),
        "video_air_dt_ut": rng.moment(),
        "video_title": rng.pick(TITLES[::2]),
        "season_nbr": rng.pick([1, 1, 1, 2]),
        "episode_nbr": rng.pick([1, 2, 3, 1, 2, 3, 1023, 1024, 2**31 - 1]),
        "parent_video_guid": rng.pick([*GUIDS, "stray"], nulls=0.1),
    }


def _make_change(rng: _RandomSampler, key: int) -> dict:
    return {
        "change_id": key,
        "src_video_guid": rng.pick([*GUIDS[:25], "new"], hot=True),
        "change_type": rng.pick(["upsert", "delete", "UPSERT"], hot=True),
        "change_ts": rng.pick(TIMESTAMPS[:3]),
        "length_in_seconds": rng.pick([1, 2]),
        "video_title": rng.pick(TITLES),
    }


def _make_event(rng: _RandomSampler, key: int) -> dict:
    event_ts = rng.moment()
    event_types = [
        "start",
        "init",
        "heartbeat",
        "ad_start",
        "ad_end",
        "error",
        "complete",
        "START",
    ]
    return {
        "event_id": key,
        "playback_id": rng.pick(range(150), hot=True),
        "visitor_id": rng.pick(range(-3, 12), hot=True),
        "video_guid": rng.pick([*GUIDS, "stray"], hot=True),
        "event_type": rng.pick(event_types, hot=True),
        "event_ts": event_ts,
        "received_ts": (event_ts or TIMESTAMPS[0])
        + timedelta(seconds=rng.choice([1, -300, -301, 600, 601, 2 * 10**7])),
        "playhead_sec": rng.pick(
            [0, -1, 30, 60, 90, 120, 600, 16_384, 16_414, 16_444, 32_768, 2**40]
        ),
        "watched_sec": rng.pick([30, 0, -30, 1, 60, 600, 601, 2**33], hot=True),
        "ad_slot": rng.pick([1, 2]),
        "device_type_nm": rng.pick(["Mobile", "Desktop", "OTT"]),
        "props": rng.pick(PAYLOADS),
    }


def _make_report_row(rng: _RandomSampler, key: int) -> dict:
    return {
        "report_row_id": key,
        "report_dt": rng.pick(TEXT_DATES),
        "rsid": rng.pick(["suite_intl", "suite_kids"], nulls=0.2),
        "video_title_nm": rng.pick([*TITLES[:3], "", "::unspecified::"], nulls=0.2),
        "video_views": rng.pick([1, 5, -1]),
        "seconds_viewed": rng.pick([0, 90]),
        "delivered_ts": rng.choice(
            [datetime(2023, 2, 1), datetime(2023, 7, 1), datetime(2024, 1, 1)]
        ),
    }


def _make_statement_line(rng: _RandomSampler, key: int) -> dict:
    # A mix of valid and deliberately malformed fields.
    fields = [
        rng.pick([str(rng.choice(DAYS))] * 30 + ['"2024-6-1"', *TEXT_DATES], nulls=0),
        rng.pick([*GUIDS[:5], '"g0"', "", '""'], hot=True, nulls=0),
        rng.choice(
            [
                "t",
                "t",
                "",
                '""',
                '"a,b"',
                '"a ""b"""',
                " t ",
                "t\\",
                "a\nb",
                '"open',
                'a"b',
                '"a"b',
                "a,b",
            ]
        ),
        rng.pick(
            ["1", "007", '"2"', "999999999999", "1000000000000", "-1", "1.0", "٣", ""],
            hot=True,
            nulls=0,
        ),
        rng.pick(["60", "0", "60", "60\n", " 60", "60,"], hot=True, nulls=0),
    ]
    return {
        "line_id": key,
        "partner_cd": rng.choice(["p|syn", "P|syn"]),
        "file_nm": "statement.csv",
        "line_nbr": rng.randint(1, 30),
        "line_txt": rng.pick([",".join(fields)] * 20 + ["", "total,9"]),
        "received_ts": rng.choice(TIMESTAMPS),
    }


def _make_goal(rng: _RandomSampler, key: int) -> dict:
    return {
        "goal_id": key,
        "month_id": rng.pick(
            [202301, 202302, 202402, 202406, 202407, 202413, 202400, 2024, 20240101]
        ),
        "video_series_nm": rng.pick([*SERIES, "Unknown"]),
        "goal_strms": rng.pick([1, 30, 300, 0, -1, 2**62]),
    }


def _make_network(rng: _RandomSampler, key: int) -> dict:
    network_id = rng.pick(range(12))
    return {
        "archive_id": key,
        "effective_date": rng.pick(TEXT_DATES[:10] * 4 + TEXT_DATES),
        "network_id": network_id,
        "network_nm": rng.pick(["n"] * 9 + ["N"]),
        "parent_network_id": rng.pick(
            [(network_id or 0) - 1] * 12 + [network_id, 5, 11, 99]
        ),
        "business_unit_nm": rng.pick(["unit"]),
    }
