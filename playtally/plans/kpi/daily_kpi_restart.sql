SELECT day_dt, count(*) AS kpi_rows, sum(strms)::BIGINT AS strms, sum(duration_min_qty) AS duration_min_qty,
    sum(cont_ad_min_qty) AS cont_ad_min_qty, sum(avail_length) AS avail_length
FROM kpi
GROUP BY day_dt
