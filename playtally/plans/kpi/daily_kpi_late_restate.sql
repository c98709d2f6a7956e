WITH parts AS (SELECT *, load_ts >= TIMESTAMP '2024-06-01 12:00:00' AS is_late FROM kpi_parts)
SELECT day_dt, bool_or(is_late) AS touched, kpi_rows,
    (sum(starts) FILTER (NOT is_late))::BIGINT AS strms_before, sum(starts)::BIGINT AS strms_after,
    sum(secs) FILTER (NOT is_late) / 60 AS minutes_before, sum(secs) / 60 AS minutes_after
FROM parts JOIN (SELECT day_dt, count(*) AS kpi_rows FROM kpi GROUP BY day_dt) USING (day_dt)
GROUP BY day_dt, kpi_rows
