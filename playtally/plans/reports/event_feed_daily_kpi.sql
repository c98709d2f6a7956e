SELECT day_dt, t_platform, ep_type, t_series, count(*) FILTER (event_type = 'start') AS strms,
    sum(new_sec_calc) / 60 AS duration_min_qty
FROM classified_events
GROUP BY ALL
