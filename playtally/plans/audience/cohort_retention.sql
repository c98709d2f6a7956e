WITH visits AS (
    SELECT *, min(month_id) OVER (PARTITION BY visitor_id) AS cohort_month,
        date_diff('month', min(day_dt) OVER (PARTITION BY visitor_id), day_dt)::INT AS months_since
    FROM detail
    WHERE visitor_id IS NOT NULL AND day_dt IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT visitor_id) AS cohort_size FROM visits GROUP BY ALL)
SELECT cohort_month, months_since, count(DISTINCT visitor_id) AS visitors, cohort_size,
    visitors / cohort_size AS retention, sum(greatest(secs, 0))::BIGINT AS seconds
FROM visits JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
