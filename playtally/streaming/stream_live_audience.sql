SELECT video_guid, time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(earlier) AS window_start,
    count(DISTINCT visitor_id) AS visitors, count(DISTINCT playback_id) AS playbacks, sum(secs)::BIGINT AS watched_sec
FROM (SELECT *, unnest([0, 5, 10]) AS earlier FROM unique_events) JOIN entries USING (video_guid)
WHERE event_ts IS NOT NULL AND primary_category_nm = 'Live'
GROUP BY ALL
