SELECT ${om.region} AS region, rsid, count(*) AS row_cnt, sum(coalesce(video_views, 0))::BIGINT AS strms
FROM suite_report
GROUP BY ALL
