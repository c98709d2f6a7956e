WITH bounded AS (
    SELECT *,
        coalesce(max(day_dt) FILTER (row_cnt > 0) OVER (PARTITION BY v9_rsid ORDER BY day_dt), DATE '2022-12-31')
            AS filled_before,
        coalesce(min(day_dt) FILTER (row_cnt > 0) OVER (PARTITION BY v9_rsid ORDER BY day_dt DESC), DATE '2024-07-01')
            AS filled_after
    FROM suite_calendar
)
SELECT v9_rsid, min(day_dt) AS start_dt, max(day_dt) AS end_dt, strftime(day_dt, '%Y%m')::INT AS month_id,
    count(*)::INT AS days, (filled_after - filled_before - 1)::INT AS gap_days
FROM bounded
WHERE row_cnt = 0
GROUP BY v9_rsid, month_id, filled_before, filled_after
