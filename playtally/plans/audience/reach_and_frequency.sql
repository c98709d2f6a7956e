SELECT month_id, series, sum(times)::BIGINT AS strms, count(*) AS reach,
    count(*) FILTER (times >= 2) AS reach_2_plus, count(*) FILTER (times >= 3) AS reach_3_plus,
    count(*) FILTER (times >= 10) AS reach_10_plus, avg(times) AS frequency
FROM (
    SELECT month_id, series, visitor_id, sum(starts) AS times
    FROM catalogued
    WHERE day_dt IS NOT NULL AND series IS NOT NULL AND visitor_id IS NOT NULL AND starts > 0
    GROUP BY ALL
)
GROUP BY ALL
