SELECT c.day_dt, count(DISTINCT visitor_id) FILTER (d.day_dt = c.day_dt) AS active_1d,
    count(DISTINCT visitor_id) FILTER (d.day_dt > c.day_dt - 7) AS active_7d, count(DISTINCT visitor_id) AS active_28d,
    active_1d / nullif(active_28d, 0) AS stickiness
FROM calendar c LEFT JOIN detail d ON d.day_dt BETWEEN c.day_dt - 27 AND c.day_dt
GROUP BY c.day_dt
