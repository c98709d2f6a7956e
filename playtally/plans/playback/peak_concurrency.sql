-- The audience can rise only where a span or a day begins, so it is counted outright at each such instant.
WITH spans AS (
    SELECT video_guid, playback_id, event_ts - to_seconds(watched_sec) AS from_ts, event_ts AS to_ts
    FROM player_events
    WHERE playback_id IS NOT NULL AND watched_sec BETWEEN 1 AND 600
),
instants AS (
    SELECT video_guid, from_ts AS peak_ts FROM spans UNION SELECT video_guid, to_ts::DATE::TIMESTAMP FROM spans
)
SELECT i.video_guid, peak_ts::DATE AS day_dt, count(DISTINCT playback_id) AS peak, peak_ts
FROM instants i JOIN spans s ON s.video_guid = i.video_guid AND from_ts <= peak_ts AND peak_ts < to_ts
GROUP BY i.video_guid, peak_ts
QUALIFY row_number() OVER (PARTITION BY i.video_guid, day_dt ORDER BY peak DESC, peak_ts) = 1
