WITH conversions AS (
    SELECT account, min(day_dt) FILTER (v15_user_status_cd = 'subscriber') AS converted_dt
    FROM detail
    WHERE account IS NOT NULL
    GROUP BY account
    HAVING min(day_dt) FILTER (v15_user_status_cd = 'registered') < converted_dt
),
shares AS (
    SELECT converted_dt, series, coalesce(sum(secs) / sum(sum(secs)) OVER (PARTITION BY c.account), 1) AS share
    FROM conversions c
    LEFT JOIN (SELECT * FROM catalogued WHERE secs > 0 AND series IS NOT NULL) v
        ON v.account = c.account AND day_dt BETWEEN converted_dt - 28 AND converted_dt - 1
    GROUP BY c.account, converted_dt, series
)
SELECT strftime(converted_dt, '%Y%m')::INT AS month_id, series, sum(share) AS credit, count(*) AS accounts
FROM shares
GROUP BY ALL
