SELECT month_id, v25_video_title_nm AS title, sum(starts)::BIGINT AS strms, sum(secs)::BIGINT AS seconds
FROM detail
WHERE day_dt IS NOT NULL
GROUP BY ALL
