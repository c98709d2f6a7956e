SELECT max(month_id) AS latest_month_id FROM series_goals
