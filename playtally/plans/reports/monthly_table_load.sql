WITH runs (run_dt) AS (VALUES (DATE '2024-01-01'), (DATE '2024-02-01'), (DATE '2024-07-01')),
seen AS (SELECT * FROM detail JOIN runs ON day_dt < run_dt AND load_ts < run_dt + INTERVAL 12 HOUR)
SELECT month_id, v1_brand_nm, sum(starts)::BIGINT AS strms, sum(secs)::BIGINT AS seconds,
    count(DISTINCT visitor_id) AS visitors, run_dt
FROM seen
WHERE month_id > (SELECT coalesce(max(month_id), 0) FROM seen earlier WHERE earlier.run_dt < seen.run_dt)
GROUP BY ALL
