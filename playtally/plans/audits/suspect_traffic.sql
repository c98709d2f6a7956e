WITH visits AS (
    SELECT visitor_id, day_dt, sum(greatest(starts, 0))::BIGINT AS strms, sum(greatest(secs, 0))::BIGINT AS seconds,
        count(DISTINCT video_guid) AS videos
    FROM detail
    WHERE visitor_id IS NOT NULL AND day_dt IS NOT NULL
    GROUP BY ALL
),
judged AS (
    SELECT *,
        CASE WHEN strms > 100 THEN if(seconds > 86400, 'both', 'starts') WHEN seconds > 86400 THEN 'time' END AS reason,
        strms / nullif(sum(strms) OVER (PARTITION BY day_dt), 0) AS day_share
    FROM visits
)
SELECT *, count(*) OVER (PARTITION BY visitor_id) AS suspect_days FROM judged WHERE reason IS NOT NULL
