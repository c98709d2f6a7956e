WITH visits AS (
    SELECT DISTINCT series, visitor_id, month_id, day_dt, min(day_dt) OVER (PARTITION BY series, visitor_id) AS first_dt
    FROM catalogued
    WHERE series IS NOT NULL AND visitor_id IS NOT NULL AND day_dt IS NOT NULL
)
SELECT d.series, d.day_dt, count(*) FILTER (v.day_dt = d.day_dt) AS visitors,
    count(DISTINCT visitor_id) AS mtd_visitors,
    count(*) FILTER (first_dt = d.day_dt) AS new_visitors
FROM (SELECT DISTINCT series, month_id, day_dt FROM visits) d
JOIN visits v ON v.series = d.series AND v.month_id = d.month_id AND v.day_dt <= d.day_dt
GROUP BY d.series, d.day_dt
