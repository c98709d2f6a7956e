SELECT day_dt, t_series, sum(starts)::BIGINT AS strms FROM kpi_parts GROUP BY ALL
