SELECT *, (sum(strms) OVER so_far)::BIGINT AS mtd_strms, (sum(seconds) OVER so_far)::BIGINT AS mtd_seconds
FROM (
    SELECT video_title AS title, day_dt, count(*) FILTER (event_type = 'start') AS strms, sum(secs)::BIGINT AS seconds
    FROM unique_events LEFT JOIN entries USING (video_guid)
    WHERE day_dt IS NOT NULL
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY title, last_day(day_dt) ORDER BY day_dt)
