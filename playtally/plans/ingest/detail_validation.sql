SELECT load_ts::DATE AS load_dt, verdict, count(*) AS row_cnt, sum(coalesce(media_start_cnt, 0))::BIGINT AS strms
FROM (
    SELECT *,
        CASE
            WHEN day_dt IS NULL THEN 'no_day'
            WHEN day_dt > load_ts::DATE THEN 'future_day'
            WHEN media_start_cnt < 0 OR hb_video_init_cnt < 0 OR duration_sec_qty < 0 OR ad_duration_sec_qty < 0
                THEN 'negative'
            WHEN duration_sec_qty > 86400 THEN 'too_long'
            WHEN row_number() OVER (PARTITION BY video_detail) = 1 THEN 'clean'
            ELSE 'duplicate'
        END AS verdict
    FROM video_detail
)
GROUP BY ALL
