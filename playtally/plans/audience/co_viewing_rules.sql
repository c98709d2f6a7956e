WITH held AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY visitor_id, month_id) AS basket, series
    FROM catalogued
    WHERE series IS NOT NULL AND visitor_id IS NOT NULL AND day_dt IS NOT NULL
),
premises AS (
    SELECT *, count(*) OVER (PARTITION BY if_series_1, if_series_2) AS premised
    FROM (
        SELECT basket, series AS if_series_1, NULL::VARCHAR AS if_series_2 FROM held
        UNION ALL
        SELECT basket, a.series, b.series FROM held a JOIN held b USING (basket) WHERE a.series < b.series
    )
),
conclusions AS (
    SELECT basket, series AS then_series, count(*) OVER (PARTITION BY series) AS concluded,
        max(basket) OVER () AS all_baskets
    FROM held
)
SELECT if_series_1, if_series_2, then_series, count(*) AS baskets, count(*) / premised AS confidence,
    confidence / (concluded / all_baskets) AS lift
FROM premises JOIN conclusions USING (basket)
WHERE then_series <> if_series_1 AND then_series IS DISTINCT FROM if_series_2
GROUP BY if_series_1, if_series_2, then_series, premised, concluded, all_baskets
HAVING count(*) >= 5 AND count(*) * 50000 >= all_baskets AND count(*) * 5 >= premised
