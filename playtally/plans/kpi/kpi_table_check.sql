WITH cells AS (
    SELECT * EXCLUDE (load_ts, starts, secs, secs_with_ads, secs_offered, early),
        bool_or(early) AS is_stored,
        [
            sum(starts) FILTER (early), sum(secs) FILTER (early),
            sum(secs_with_ads) FILTER (early), sum(secs_offered) FILTER (early)
        ] AS as_stored,
        [sum(starts), sum(secs), sum(secs_with_ads), sum(secs_offered)] AS as_fed
    FROM (SELECT *, load_ts < TIMESTAMP '2024-06-01 12:00:00' AS early FROM kpi_parts)
    GROUP BY ALL
)
SELECT day_dt, count(*) FILTER (is_stored) AS kpi_rows, count(*) FILTER (NOT is_stored) AS missing_rows,
    0::BIGINT AS surplus_rows, count(*) FILTER (is_stored AND as_stored IS DISTINCT FROM as_fed) AS changed_rows,
    coalesce(sum(as_stored[1]), 0)::BIGINT AS stored_strms, coalesce(sum(as_fed[1]), 0)::BIGINT AS feed_strms,
    missing_rows + changed_rows = 0 AS is_current
FROM cells
WHERE day_dt <= (SELECT max(day_dt) FROM cells WHERE is_stored)
GROUP BY day_dt
