WITH daily AS (
    SELECT series, day_dt, sum(starts)::BIGINT AS strms
    FROM catalogued
    WHERE series IS NOT NULL AND day_dt IS NOT NULL
    GROUP BY ALL
),
totals AS (
    SELECT d.*, sum(if(d.day_dt - p.day_dt < 7, p.strms, 0))::BIGINT AS strms_7d, sum(p.strms)::BIGINT AS strms_28d,
        sum(if(d.day_dt - p.day_dt BETWEEN 7 AND 13, p.strms, 0))::BIGINT AS prior_7d
    FROM daily d JOIN daily p ON p.series = d.series AND d.day_dt - p.day_dt BETWEEN 0 AND 27
    GROUP BY d.series, d.day_dt, d.strms
)
SELECT *, (strms_7d - prior_7d) / nullif(prior_7d, 0) AS growth FROM totals
