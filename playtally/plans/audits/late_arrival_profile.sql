SELECT *,
    sum(row_cnt) OVER (PARTITION BY v9_rsid ORDER BY lag_days) / sum(row_cnt) OVER (PARTITION BY v9_rsid)
        AS arrived_share
FROM (
    SELECT v9_rsid, (load_ts::DATE - day_dt)::INT AS lag_days, count(*) AS row_cnt, count(DISTINCT day_dt) AS days_hit,
        sum(starts)::BIGINT AS strms
    FROM detail
    WHERE day_dt IS NOT NULL
    GROUP BY ALL
)
