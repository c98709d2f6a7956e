SELECT day_dt, t_series, sum(secs_offered) / 60 AS avail_length FROM kpi_parts GROUP BY ALL
