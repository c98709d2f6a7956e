SELECT day_dt, video_guid, series, day_dt - air_dt > 35 AS is_repeat, sum(starts)::BIGINT AS strms,
    sum(secs)::BIGINT AS seconds, count(DISTINCT visitor_id) AS visitors
FROM catalogued
WHERE day_dt IS NOT NULL AND primary_category_nm = 'Full Episodes'
GROUP BY ALL
