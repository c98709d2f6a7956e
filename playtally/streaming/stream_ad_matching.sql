SELECT s.event_id AS start_event_id, s.playback_id, s.ad_slot, s.event_ts AS start_ts, e.event_id AS end_event_id,
    (epoch_us(e.event_ts) - epoch_us(s.event_ts)) // 1000 AS played_ms, e.event_id IS NOT NULL AS completed
FROM unique_events s
LEFT JOIN (SELECT * FROM unique_events WHERE event_type = 'ad_end') e
    ON e.playback_id = s.playback_id AND e.ad_slot = s.ad_slot
    AND e.event_ts BETWEEN s.event_ts AND s.event_ts + INTERVAL 120 SECOND
WHERE s.event_type = 'ad_start' AND s.playback_id IS NOT NULL AND s.ad_slot IS NOT NULL AND s.event_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.event_id ORDER BY e.event_ts, e.event_id) = 1
