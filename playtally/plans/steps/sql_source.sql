SELECT day_dt, v9_rsid, count(*) AS row_cnt, sum(media_start_cnt)::BIGINT AS strms, max(load_ts) AS last_load_ts
FROM video_detail JOIN calendar USING (day_dt)
GROUP BY ALL
