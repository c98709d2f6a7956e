WITH daily AS (
    SELECT day_dt, network_id, count(*) AS row_cnt, sum(starts)::BIGINT AS strms FROM detail GROUP BY ALL
),
dated AS (
    SELECT *, (SELECT max(s.effective_date) FROM snapshots s WHERE s.effective_date <= day_dt) AS effective_date
    FROM daily
)
SELECT day_dt, network_id, effective_date, network_nm, business_unit_nm, row_cnt, strms
FROM dated LEFT JOIN snapshots USING (effective_date, network_id)
