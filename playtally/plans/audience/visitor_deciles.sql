WITH totals AS (
    SELECT month_id, visitor_id, sum(secs)::BIGINT AS total
    FROM detail
    WHERE day_dt IS NOT NULL AND visitor_id IS NOT NULL AND secs BETWEEN 1 AND 86400
    GROUP BY ALL
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY month_id ORDER BY total DESC, visitor_id) - 1 AS place,
        (1 + 10 * place // count(*) OVER (PARTITION BY month_id))::INT AS decile,
        sum(total) OVER (PARTITION BY month_id) AS month_total
    FROM totals
)
SELECT month_id, decile, count(*) AS visitors, sum(total)::BIGINT AS seconds, min(total) AS min_seconds,
    max(total) AS max_seconds, sum(total) / month_total AS share
FROM placed
GROUP BY month_id, decile, month_total
