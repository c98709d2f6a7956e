SELECT *, row_cnt / sum(row_cnt) OVER (PARTITION BY month_id) AS row_share
FROM (
    SELECT month_id,
        CASE
            WHEN day_dt IS NULL OR day_dt < DATE '2023-01-01' THEN 'day'
            WHEN v32_video_partner_cd IN ('blocked_partner', '-') THEN 'partner'
            WHEN v9_rsid = 'suite_blocked' THEN 'suite'
            WHEN v1_brand_nm LIKE 'news_site_%' THEN 'news_brand'
            WHEN v1_brand_nm LIKE '%sports_site_%' THEN 'sports_brand'
            ELSE 'kept'
        END AS reason,
        count(*) AS row_cnt, sum(starts)::BIGINT AS strms, sum(secs)::BIGINT AS seconds
    FROM detail
    GROUP BY ALL
)
