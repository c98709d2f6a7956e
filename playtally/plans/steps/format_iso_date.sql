SELECT *, strftime(day_dt, '%Y-%m-%d') AS day_iso FROM viewing_days
