WITH feed_days (table_nm, day_dt) AS (
    SELECT 'video_detail', day_dt FROM video_detail
    UNION ALL SELECT 'player_events', timezone('America/New_York', timezone('UTC', event_ts))::DATE FROM player_events
    UNION ALL
    SELECT 'content_changes', timezone('America/New_York', timezone('UTC', change_ts))::DATE FROM content_changes
    UNION ALL SELECT 'suite_report', day_dt FROM dated_report
    UNION ALL
    SELECT 'networks_archive', if(
        regexp_full_match(effective_date, '\d{4}-\d\d?-\d\d?') AND effective_date >= '0001',
        try_cast(effective_date AS DATE), NULL
    )
    FROM networks_archive
),
feeds (table_nm) AS (
    VALUES ('video_detail'), ('player_events'), ('content_changes'), ('suite_report'), ('networks_archive')
),
latest AS (SELECT table_nm, max(day_dt) AS latest_dt, count(*) - count(day_dt) AS undated FROM feed_days GROUP BY ALL)
SELECT table_nm, latest_dt, strftime(latest_dt, '%Y%m')::INT AS latest_month_id,
    (DATE '2024-06-30' - latest_dt)::INT AS days_behind, latest_dt + 1 AS next_start_dt,
    CASE
        WHEN latest_dt IS NULL THEN 'empty' WHEN days_behind < 0 THEN 'ahead' WHEN days_behind = 0 THEN 'current'
        WHEN days_behind = 1 THEN 'due' ELSE 'behind'
    END AS status,
    coalesce(undated, 0) AS undated_rows
FROM feeds LEFT JOIN latest USING (table_nm)
