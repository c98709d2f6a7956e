WITH spans AS (
    SELECT video_guid, visitor_id, event_ts - to_seconds(watched_sec) AS from_ts, event_ts AS to_ts
    FROM unique_events JOIN entries USING (video_guid)
    WHERE primary_category_nm = 'Live' AND watched_sec BETWEEN 1 AND 600
),
pieces AS (
    SELECT *, epoch_us(least(to_ts, hour_ts + INTERVAL 1 HOUR)) - epoch_us(greatest(from_ts, hour_ts)) AS micros
    FROM (
        SELECT *, unnest(list_distinct([date_trunc('hour', from_ts), date_trunc('hour', to_ts)])) AS hour_ts FROM spans
    )
)
SELECT video_guid, hour_ts, count(DISTINCT visitor_id) AS visitors, sum(micros) / 60e6 AS watched_min,
    sum(micros) / 3600e6 AS average_audience
FROM pieces
WHERE micros > 0
GROUP BY ALL
