WITH RECURSIVE links AS (SELECT DISTINCT visitor_id, account FROM detail WHERE visitor_id IS NOT NULL),
reached (origin, visitor_id) AS (
    SELECT visitor_id, visitor_id FROM links
    UNION
    SELECT origin, b.visitor_id
    FROM reached JOIN links a USING (visitor_id) JOIN links b ON b.account = a.account AND b.visitor_id > origin
),
homes AS (
    SELECT month_id, household, count(DISTINCT visitor_id) AS devices
    FROM detail JOIN (SELECT visitor_id, min(origin) AS household FROM reached GROUP BY ALL) USING (visitor_id)
    WHERE day_dt IS NOT NULL
    GROUP BY ALL
)
SELECT month_id, sum(devices)::BIGINT AS visitors, count(*) AS households,
    count(*) FILTER (devices > 1) AS multi_device_households, max(devices) AS largest_household,
    avg(devices) AS visitors_per_household
FROM homes
GROUP BY ALL
