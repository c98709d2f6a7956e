WITH edits AS (
    SELECT src_video_guid AS video_guid, (change_ts, change_id) AS precedence,
        timezone('America/New_York', timezone('UTC', change_ts))::DATE AS from_dt,
        [if(change_type = 'upsert', primary_category_nm, NULL)] AS category
    FROM content_changes
    WHERE change_ts IS NOT NULL AND change_type IN ('upsert', 'delete')
),
days AS (
    SELECT video_guid, day_dt, month_id, day_strms, [primary_category_nm] AS at_first,
        arg_max(category, precedence) FILTER (from_dt <= day_dt) AS by_then, arg_max(category, precedence) AS by_now
    FROM (SELECT video_guid, day_dt, month_id, sum(starts) AS day_strms FROM detail GROUP BY ALL)
    JOIN edits USING (video_guid)
    LEFT JOIN entries USING (video_guid)
    WHERE day_dt IS NOT NULL
    GROUP BY ALL
)
SELECT month_id, coalesce(by_then, at_first)[1] AS category_then, by_now[1] AS category_now,
    count(DISTINCT video_guid) AS videos, sum(day_strms)::BIGINT AS strms
FROM days
WHERE category_then IS DISTINCT FROM category_now
GROUP BY ALL
