WITH RECURSIVE links AS (SELECT DISTINCT visitor_id, account FROM detail WHERE visitor_id IS NOT NULL),
reached (origin, visitor_id) AS (
    SELECT visitor_id, visitor_id FROM links
    UNION
    SELECT origin, b.visitor_id
    FROM reached JOIN links a USING (visitor_id) JOIN links b ON b.account = a.account AND b.visitor_id > origin
),
members AS (SELECT visitor_id, min(origin) AS cluster_id FROM reached GROUP BY ALL),
clusters AS (
    SELECT cluster_id, count(DISTINCT visitor_id) AS cluster_visitors, count(DISTINCT account) AS cluster_accounts
    FROM members JOIN links USING (visitor_id)
    GROUP BY ALL
)
SELECT * FROM members JOIN clusters USING (cluster_id)
