SELECT goal_id, month_id,
    strftime(first_dt - INTERVAL 1 MONTH, '%Y%m')::INT AS month_before,
    strftime(first_dt - INTERVAL 3 MONTH, '%Y%m')::INT AS quarter_before,
    strftime(first_dt - INTERVAL 12 MONTH, '%Y%m')::INT AS year_before
FROM (SELECT *, try(make_date(month_id // 100, month_id % 100, 1)) AS first_dt FROM series_goals)
