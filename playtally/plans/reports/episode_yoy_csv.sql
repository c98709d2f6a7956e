WITH monthly AS (
    SELECT month_id, series, day_dt - air_dt > 35 AS is_repeat, sum(starts)::BIGINT AS strms,
        sum(secs)::BIGINT AS seconds
    FROM catalogued
    WHERE day_dt IS NOT NULL AND primary_category_nm = 'Full Episodes'
    GROUP BY ALL
)
SELECT m.*, p.strms AS prior_strms, p.seconds AS prior_seconds, (m.strms - p.strms) / nullif(p.strms, 0) AS strms_change
FROM monthly m
LEFT JOIN monthly p ON p.month_id = m.month_id - 100 AND p.series IS NOT DISTINCT FROM m.series
    AND p.is_repeat IS NOT DISTINCT FROM m.is_repeat
