WITH RECURSIVE runs (run_nbr, run_dt) AS (
    VALUES (1, DATE '2024-06-01'), (2, DATE '2024-06-02'), (3, DATE '2024-06-02'), (4, DATE '2024-06-05'),
        (5, DATE '2024-07-01')
),
seen AS (
    SELECT run_nbr, run_dt, max(day_dt::DATE) AS seen_dt
    FROM runs LEFT JOIN kpi_parts ON load_ts < run_dt + INTERVAL 12 HOUR
    GROUP BY ALL
),
progress (run_nbr, run_dt, found_dt, reached_dt) AS (
    SELECT 0, NULL::DATE, NULL::DATE, DATE '2022-12-31'
    UNION ALL
    SELECT seen.run_nbr, seen.run_dt, reached_dt,
        if(reached_dt = seen.run_dt - 1, reached_dt, greatest(reached_dt, seen_dt))
    FROM progress JOIN seen ON seen.run_nbr = progress.run_nbr + 1
)
SELECT kpi_parts.* EXCLUDE (load_ts, starts, secs, secs_with_ads, secs_offered),
    sum(starts)::BIGINT AS strms, sum(secs) / 60 AS duration_min_qty, sum(secs_with_ads) / 60 AS cont_ad_min_qty,
    sum(secs_offered) / 60 AS avail_length, run_dt
FROM kpi_parts
JOIN progress ON day_dt::DATE > found_dt AND day_dt::DATE <= reached_dt AND load_ts < run_dt + INTERVAL 12 HOUR
GROUP BY ALL
