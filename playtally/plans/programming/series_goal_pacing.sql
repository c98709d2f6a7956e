WITH revised AS (
    SELECT * FROM series_goals
    WHERE video_series_nm IS NOT NULL
    QUALIFY goal_id = max(goal_id) OVER (PARTITION BY month_id, video_series_nm)
),
goals AS (
    SELECT *, try_strptime(month_id::VARCHAR, '%Y%m')::DATE AS first_dt, day(last_day(first_dt)) AS month_days
    FROM revised
    WHERE goal_strms > 0 AND month_id BETWEEN 100001 AND 999912 AND month_id % 100 BETWEEN 1 AND 12
),
running AS (
    SELECT g.*, coalesce(sum(greatest(starts, 0)), 0) AS so_far
    FROM (SELECT *, unnest(generate_series(1, month_days))::INT AS day_nbr FROM goals) g
    LEFT JOIN catalogued c ON c.series = g.video_series_nm AND c.month_id = g.month_id AND day(day_dt) <= day_nbr
    GROUP BY ALL
)
SELECT month_id, video_series_nm, goal_strms, max(so_far)::BIGINT AS strms, max(so_far) / goal_strms AS attainment,
    min(first_dt + day_nbr - 1) FILTER (so_far >= goal_strms) AS reached_dt,
    (count(*) FILTER (so_far * month_days < goal_strms::HUGEINT * day_nbr))::INT AS days_behind
FROM running
GROUP BY month_id, video_series_nm, goal_strms
