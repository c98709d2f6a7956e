SELECT month_id, series, is_live, count(*) AS views, count(*) FILTER (qualified) AS qualified,
    count(*) FILTER (qualified) / count(*) AS qualified_rate
FROM started_views
GROUP BY ALL
