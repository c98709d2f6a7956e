WITH marked AS (
    SELECT *,
        event_ts < lag(event_ts) OVER (PARTITION BY visitor_id ORDER BY event_ts) + INTERVAL 30 MINUTE AS continues
    FROM unique_events
    WHERE visitor_id IS NOT NULL AND event_ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY visitor_id ORDER BY event_ts) AS session_nbr
    FROM marked
)
SELECT visitor_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS event_cnt,
    count(DISTINCT playback_id) AS playbacks, count(DISTINCT video_guid) AS videos, sum(secs)::BIGINT AS watched_sec
FROM numbered
GROUP BY visitor_id, session_nbr
