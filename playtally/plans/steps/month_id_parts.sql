SELECT goal_id, month_id, month_id // 100 AS year_nbr, month_id % 100 AS month_nbr FROM series_goals
