WITH running AS (
    SELECT playback_id, video_guid, primary_category_nm IS NOT DISTINCT FROM 'Live' AS is_live, length_in_seconds,
        event_ts, sum(watched_sec) OVER (PARTITION BY playback_id, video_guid ORDER BY event_ts, event_id) AS so_far
    FROM unique_events JOIN entries USING (video_guid)
    WHERE playback_id IS NOT NULL AND event_ts IS NOT NULL AND watched_sec BETWEEN 1 AND 600
)
SELECT playback_id, video_guid, is_live, min(event_ts) AS qualified_ts, min(so_far)::BIGINT AS qualified_sec
FROM running
WHERE if(is_live, so_far > 600, length_in_seconds > 0 AND so_far * 10 > length_in_seconds)
GROUP BY ALL
