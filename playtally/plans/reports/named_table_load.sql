WITH RECURSIVE runs (run_nbr, run_dt) AS (
    VALUES (1, DATE '2024-05-01'), (2, DATE '2024-05-02'), (3, DATE '2024-05-02'), (4, DATE '2024-06-05'),
        (5, DATE '2024-07-01'), (6, DATE '2024-07-01')
),
seen AS (
    SELECT run_nbr, run_dt,
        (SELECT max(day_dt::DATE) FROM kpi_parts WHERE load_ts < run_dt + INTERVAL 12 HOUR) AS seen_dt,
        (
            SELECT max(month_id) FROM detail
            WHERE day(run_dt) = 1 AND day_dt < run_dt AND load_ts < run_dt + INTERVAL 12 HOUR
        ) AS seen_month
    FROM runs
),
progress (run_nbr, run_dt, found_dt, reached_dt, found_month, reached_month) AS (
    SELECT 0, NULL::DATE, NULL::DATE, NULL::DATE, NULL::INT, NULL::INT
    UNION ALL
    SELECT seen.run_nbr, seen.run_dt,
        reached_dt, if(reached_dt = seen.run_dt - 1, reached_dt, greatest(reached_dt, seen_dt)),
        reached_month, greatest(reached_month, seen_month)
    FROM progress JOIN seen ON seen.run_nbr = progress.run_nbr + 1
),
daily AS (
    SELECT run_nbr, kpi_parts.* EXCLUDE (load_ts, starts, secs, secs_with_ads, secs_offered), sum(starts) AS strms
    FROM kpi_parts
    JOIN progress ON day_dt::DATE > coalesce(found_dt, DATE '0001-01-01') AND day_dt::DATE <= reached_dt
        AND load_ts < run_dt + INTERVAL 12 HOUR
    GROUP BY ALL
),
monthly AS (
    SELECT run_nbr, month_id, v1_brand_nm, sum(starts) AS strms
    FROM detail
    JOIN progress ON month_id > coalesce(found_month, 0) AND month_id <= reached_month
        AND load_ts < run_dt + INTERVAL 12 HOUR
    GROUP BY ALL
)
SELECT progress.run_nbr, 'daily' AS job_nm, found_dt::VARCHAR AS latest_before, reached_dt::VARCHAR AS latest_after,
    count(daily.run_nbr) AS table_rows, coalesce(sum(strms), 0)::BIGINT AS table_strms,
    CASE WHEN found_dt = run_dt - 1 THEN NULL WHEN found_dt < run_dt - 2 THEN 'warning' ELSE 'done' END AS notice
FROM progress LEFT JOIN daily ON daily.run_nbr <= progress.run_nbr
WHERE progress.run_nbr > 0
GROUP BY ALL
UNION ALL
SELECT progress.run_nbr, 'monthly', found_month::VARCHAR, reached_month::VARCHAR, count(monthly.run_nbr),
    coalesce(sum(strms), 0)::BIGINT, NULL
FROM progress LEFT JOIN monthly ON monthly.run_nbr <= progress.run_nbr
WHERE progress.run_nbr > 0
GROUP BY ALL
