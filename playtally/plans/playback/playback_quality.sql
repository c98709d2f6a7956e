WITH payloads AS (
    SELECT strftime(event_ts, '%Y%m')::INT AS month_id, secs,
        if(json_type(try_cast(props AS JSON)) = 'OBJECT', try_cast(props AS JSON), NULL) AS payload
    FROM unique_events
    WHERE event_ts IS NOT NULL AND props IS NOT NULL
),
typed AS (
    SELECT *,
        if(json_type(payload, '$.cdn') = 'VARCHAR', payload ->> '$.cdn', NULL) AS cdn,
        if(json_type(payload, '$.error.code') = 'VARCHAR', payload ->> '$.error.code', NULL) AS code,
        if(json_type(payload, '$.buffer_ms') LIKE '%BIGINT', try_cast(payload ->> '$.buffer_ms' AS HUGEINT), NULL)
            AS stall,
        if(json_type(payload, '$.bitrate_kbps') LIKE '%BIGINT', try_cast(payload ->> '$.bitrate_kbps' AS HUGEINT), NULL)
            AS rate,
        stall BETWEEN 0 AND 1000000000 AS has_stall,
        rate BETWEEN 0 AND 1000000000 AND secs > 0 AS has_rate
    FROM payloads
)
SELECT month_id, cdn, count(*) AS event_cnt, count(*) - count(payload) AS unreadable,
    count(*) FILTER (has_stall) AS stalls, coalesce(sum(stall) FILTER (has_stall), 0)::BIGINT AS stall_ms,
    count(code) AS errors, first(code ORDER BY code_cnt DESC, code) FILTER (code IS NOT NULL) AS top_error,
    sum(rate * secs) FILTER (has_rate) / sum(secs) FILTER (has_rate) AS mean_kbps
FROM (SELECT *, count(*) OVER (PARTITION BY month_id, cdn, code) AS code_cnt FROM typed)
GROUP BY month_id, cdn
