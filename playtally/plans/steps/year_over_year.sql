WITH monthly AS (
    SELECT month_id, v1_brand_nm, sum(starts)::BIGINT AS strms, sum(secs)::BIGINT AS seconds
    FROM detail
    WHERE day_dt IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, p.strms AS prior_strms, p.seconds AS prior_seconds
FROM monthly m
LEFT JOIN monthly p ON p.month_id = m.month_id - 100 AND p.v1_brand_nm IS NOT DISTINCT FROM m.v1_brand_nm
