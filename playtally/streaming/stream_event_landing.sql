SELECT received_ts::DATE AS received_dt,
    CASE
        WHEN event_ts IS NULL THEN 'no_time' WHEN event_ts > received_ts + INTERVAL 300 SECOND THEN 'clock_ahead'
        WHEN playback_id IS NULL THEN 'no_playback' ELSE 'ok'
    END AS status,
    count(*) AS event_cnt, count(*) FILTER (received_ts > event_ts + INTERVAL 600 SECOND) AS late_cnt,
    sum(secs)::BIGINT AS watched_sec
FROM unique_events
GROUP BY ALL
