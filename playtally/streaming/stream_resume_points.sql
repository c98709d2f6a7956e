SELECT visitor_id, video_guid, playhead_sec, event_ts AS updated_ts
FROM unique_events
WHERE visitor_id IS NOT NULL AND video_guid IS NOT NULL AND event_ts IS NOT NULL AND playhead_sec >= 0
QUALIFY row_number() OVER (PARTITION BY visitor_id, video_guid ORDER BY event_ts DESC, event_id DESC) = 1
    AND event_type IS DISTINCT FROM 'complete'
