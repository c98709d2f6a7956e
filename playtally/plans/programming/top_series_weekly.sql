WITH weekly AS (
    SELECT date_trunc('week', day_dt)::DATE AS week_dt, category_level1_nm AS daypart, series,
        sum(secs)::BIGINT AS seconds
    FROM catalogued
    WHERE day_dt IS NOT NULL AND secs > 0 AND series IS NOT NULL AND category_level1_nm IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week_dt, daypart ORDER BY seconds DESC, series)::INT AS chart_rank,
        seconds / sum(seconds) OVER (PARTITION BY week_dt, daypart) AS share
    FROM weekly
)
SELECT r.week_dt, r.daypart, r.chart_rank, r.series, r.seconds, p.chart_rank AS prior_rank, r.share
FROM ranked r LEFT JOIN ranked p ON p.week_dt = r.week_dt - 7 AND p.daypart = r.daypart AND p.series = r.series
WHERE r.chart_rank <= 10
