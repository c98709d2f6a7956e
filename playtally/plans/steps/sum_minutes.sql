SELECT day_dt, t_series, sum(secs) / 60 AS duration_min_qty, sum(secs_with_ads) / 60 AS cont_ad_min_qty
FROM kpi_parts
GROUP BY ALL
