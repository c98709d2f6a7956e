WITH ages AS (
    SELECT series, day_dt - air_dt AS age, sum(starts) AS starts
    FROM catalogued
    WHERE starts > 0 AND primary_category_nm = 'Full Episodes' AND series IS NOT NULL
        AND day_dt - air_dt BETWEEN 0 AND 35
    GROUP BY ALL
),
points AS (
    SELECT series, starts, ln(1 + age) AS x, ln(1 + coalesce(starts, 0)) AS y
    FROM (SELECT DISTINCT series, unnest(range(36)) AS age FROM ages) LEFT JOIN ages USING (series, age)
)
SELECT series, sum(starts)::BIGINT AS strms, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope,
    if(min(y) < max(y), corr(y, x) ** 2, NULL) AS r2
FROM points
GROUP BY series
