WITH stored AS (
    SELECT 'video_detail' AS table_nm, day_dt, visitor_id, account, load_ts AS seen_ts FROM detail
    UNION ALL
    SELECT 'player_events', received_ts::DATE, visitor_id, NULL, received_ts FROM player_events
),
judged AS (
    SELECT *, visitor_id IS NOT NULL AND max(seen_ts) OVER (PARTITION BY visitor_id) < DATE '2023-07-01' AS expired
    FROM stored
)
SELECT table_nm, day_dt, count(*) AS row_cnt, count(*) FILTER (expired) AS erased_rows,
    count(*) FILTER (expired OR visitor_id IS NULL) AS anonymous_rows,
    count(DISTINCT visitor_id) FILTER (NOT expired) AS visitors,
    count(DISTINCT account) FILTER (NOT expired) AS accounts
FROM judged
GROUP BY ALL
