WITH timed AS (SELECT * FROM unique_events WHERE playback_id IS NOT NULL AND event_ts IS NOT NULL),
entering AS (
    SELECT * FROM timed
    WHERE event_type = 'init'
    QUALIFY row_number() OVER (PARTITION BY playback_id ORDER BY event_ts, event_id) = 1
),
starting AS (
    SELECT *, (
        SELECT min(t.event_ts) FROM timed t
        WHERE t.playback_id = e.playback_id AND t.event_type = 'start' AND t.event_ts >= e.event_ts
    ) AS start_ts
    FROM entering e
),
playbacks AS (
    SELECT *,
        EXISTS (
            FROM timed t WHERE t.playback_id = s.playback_id AND t.event_type = 'complete' AND t.event_ts >= start_ts
        ) AS is_completed,
        start_ts IS NULL AND playback_id IN (SELECT playback_id FROM timed WHERE event_type = 'error') AS is_failed
    FROM starting s
)
SELECT strftime(event_ts, '%Y%m')::INT AS month_id, device_type_nm, count(*) AS entered, count(start_ts) AS started,
    count(*) FILTER (is_completed) AS completed, count(*) FILTER (is_failed) AS failed,
    median((epoch_us(start_ts) - epoch_us(event_ts)) // 1000)::DOUBLE AS median_startup_ms
FROM playbacks
GROUP BY ALL
