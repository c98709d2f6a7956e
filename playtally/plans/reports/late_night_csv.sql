SELECT month_id, video_guid, series, video_title AS title, primary_category_nm AS category, air_dt,
    sum(starts)::BIGINT AS strms, sum(secs)::BIGINT AS seconds, count(DISTINCT visitor_id) AS visitors
FROM catalogued
WHERE day_dt < DATE '2024-07-01' AND category_level1_nm = 'Late Night'
GROUP BY ALL
