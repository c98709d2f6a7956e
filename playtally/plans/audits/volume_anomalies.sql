WITH compared AS (
    SELECT d.v9_rsid, d.day_dt, d.row_cnt, median(p.row_cnt)::DOUBLE AS baseline
    FROM suite_calendar d JOIN suite_calendar p ON p.v9_rsid = d.v9_rsid AND d.day_dt - p.day_dt IN (7, 14, 21, 28)
    WHERE d.day_dt >= DATE '2023-01-29'
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN baseline < 5 THEN 'low_volume' WHEN row_cnt < baseline / 2 THEN 'drop'
        WHEN row_cnt > baseline * 1.5 THEN 'spike' ELSE 'normal'
    END AS verdict
FROM compared
