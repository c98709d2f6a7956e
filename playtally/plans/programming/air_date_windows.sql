SELECT video_guid, air_dt,
    sum(if(day_dt < air_dt, starts, 0))::BIGINT AS strms_early,
    sum(if(day_dt = air_dt, starts, 0))::BIGINT AS strms_0,
    sum(if(day_dt - air_dt BETWEEN 0 AND 3, starts, 0))::BIGINT AS strms_3,
    sum(if(day_dt - air_dt BETWEEN 0 AND 7, starts, 0))::BIGINT AS strms_7,
    sum(if(day_dt - air_dt BETWEEN 0 AND 35, starts, 0))::BIGINT AS strms_35,
    sum(if(day_dt IS NOT NULL, starts, 0))::BIGINT AS strms_all
FROM entries LEFT JOIN detail USING (video_guid)
WHERE primary_category_nm = 'Full Episodes' AND air_dt IS NOT NULL
GROUP BY video_guid, air_dt
