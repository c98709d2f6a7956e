SELECT *, if(last_day(day_dt) < DATE '2024-06-29', last_day(day_dt) + 1, NULL) AS start_dt,
    if(start_dt IS NULL, NULL, least(last_day(start_dt), DATE '2024-06-29')) AS end_dt,
    start_dt::VARCHAR AS start_iso, end_dt::VARCHAR AS end_iso
FROM viewing_days
