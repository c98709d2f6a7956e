WITH monthly AS (
    SELECT month_id, network_id, date_trunc('month', day_dt)::DATE AS window_start,
        least(last_day(day_dt), DATE '2024-06-29') AS window_end, sum(starts)::BIGINT AS strms,
        sum(secs)::BIGINT AS seconds
    FROM detail
    WHERE day_dt BETWEEN DATE '2023-01-01' AND DATE '2024-06-29'
    GROUP BY ALL
),
dated AS (
    SELECT *, (SELECT max(s.effective_date) FROM snapshots s WHERE s.effective_date <= window_start) AS effective_date
    FROM monthly
)
SELECT month_id, network_id, window_start, window_end, effective_date, network_nm, business_unit_nm, strms, seconds
FROM dated LEFT JOIN snapshots USING (effective_date, network_id)
