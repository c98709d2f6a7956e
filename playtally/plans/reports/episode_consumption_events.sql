WITH openings AS (
    SELECT playback_id, day_dt, video_guid, visitor_id
    FROM unique_events
    WHERE event_type = 'start' AND event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY playback_id ORDER BY event_ts, event_id) = 1
),
playbacks AS (
    SELECT playback_id, bool_or(event_type = 'complete') AS is_complete, sum(secs) AS secs
    FROM unique_events
    GROUP BY ALL
)
SELECT day_dt, video_guid, count(*) AS strms, count(*) FILTER (is_complete) AS completed,
    sum(secs)::BIGINT AS seconds, count(DISTINCT visitor_id) AS visitors
FROM openings JOIN playbacks USING (playback_id) JOIN entries USING (video_guid)
WHERE primary_category_nm = 'Full Episodes'
GROUP BY ALL
