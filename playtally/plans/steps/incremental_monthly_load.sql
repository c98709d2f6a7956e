SELECT month_id, v32_video_partner_cd, sum(starts)::BIGINT AS strms, sum(secs)::BIGINT AS seconds
FROM detail
WHERE month_id < 202407
GROUP BY ALL
