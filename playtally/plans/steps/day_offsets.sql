SELECT *, day_dt - 1 AS yesterday_dt, day_dt - 2 AS day_before_dt, day_dt + 1 AS next_dt,
    day(day_dt) = 1 AS is_month_start
FROM viewing_days
