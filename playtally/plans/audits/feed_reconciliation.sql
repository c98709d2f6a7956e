WITH d AS (
    SELECT day_dt, visitor_id, video_guid, sum(greatest(secs, 0)) AS detail_secs
    FROM detail
    WHERE visitor_id IN (SELECT visitor_id FROM player_events)
    GROUP BY ALL
),
e AS (SELECT day_dt, visitor_id, video_guid, sum(secs) AS event_secs FROM unique_events GROUP BY ALL)
SELECT day_dt,
    CASE
        WHEN event_secs IS NULL THEN 'detail_only' WHEN detail_secs IS NULL THEN 'events_only'
        WHEN abs(detail_secs - event_secs) <= 60 THEN 'agree' ELSE 'differ'
    END AS outcome,
    count(*) AS viewings, coalesce(sum(detail_secs), 0)::BIGINT AS detail_seconds,
    coalesce(sum(event_secs), 0)::BIGINT AS event_seconds
FROM d FULL JOIN e USING (day_dt, visitor_id, video_guid)
WHERE day_dt IS NOT NULL AND visitor_id IS NOT NULL AND video_guid IS NOT NULL
GROUP BY ALL
