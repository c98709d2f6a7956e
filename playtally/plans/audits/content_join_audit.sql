SELECT month_id,
    CASE WHEN video_guid IS NULL THEN 'no_guid' WHEN n = 0 THEN 'unmatched' WHEN n = 1 THEN 'single' ELSE 'multiple' END
        AS match_status,
    count(*) AS fact_rows, count(DISTINCT video_guid) AS guids, sum(greatest(n, 1))::BIGINT AS joined_rows,
    sum(starts)::BIGINT AS strms, sum(starts * greatest(n - 1, 0))::BIGINT AS extra_strms
FROM (SELECT *, (SELECT count(*) FROM video_content WHERE src_video_guid = video_guid) AS n FROM detail)
GROUP BY ALL
