WITH account_days AS (
    SELECT account, day_dt, bool_or(v15_user_status_cd = 'subscriber') AS is_subscriber, sum(greatest(secs, 0)) AS secs
    FROM detail
    WHERE account IS NOT NULL AND day_dt IS NOT NULL AND v15_user_status_cd <> ''
    GROUP BY ALL
),
spells AS (
    SELECT *, row_number() OVER (PARTITION BY account ORDER BY day_dt)
        - row_number() OVER (PARTITION BY account, is_subscriber ORDER BY day_dt) AS spell
    FROM account_days
)
SELECT account, min(day_dt) AS first_dt, max(day_dt) AS last_dt, is_subscriber, count(*) AS active_days,
    sum(secs)::BIGINT AS seconds
FROM spells
GROUP BY account, is_subscriber, spell
