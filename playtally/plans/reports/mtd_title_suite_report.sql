SELECT *, (sum(strms) OVER so_far)::BIGINT AS mtd_strms, (sum(seconds) OVER so_far)::BIGINT AS mtd_seconds
FROM (
    SELECT ${om.t_title} AS title, day_dt, sum(coalesce(video_views, 0))::BIGINT AS strms,
        sum(coalesce(seconds_viewed, 0))::BIGINT AS seconds
    FROM latest_report
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY title, last_day(day_dt) ORDER BY day_dt)
