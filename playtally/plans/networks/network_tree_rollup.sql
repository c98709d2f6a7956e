WITH RECURSIVE month_snapshots AS (
    SELECT month_id, max(effective_date) AS effective_date
    FROM (SELECT DISTINCT month_id, date_trunc('month', day_dt) AS first_dt FROM detail)
    JOIN snapshots ON effective_date <= first_dt
    GROUP BY ALL
),
networks AS (SELECT * FROM month_snapshots JOIN snapshots USING (effective_date) WHERE network_id IS NOT NULL),
branches (month_id, network_id, member_id) AS (
    SELECT month_id, network_id, network_id FROM networks
    UNION
    SELECT b.month_id, b.network_id, n.network_id
    FROM branches b JOIN networks n ON n.month_id = b.month_id AND n.parent_network_id = b.member_id
)
SELECT b.month_id, b.network_id, count(DISTINCT member_id) AS branch_networks,
    coalesce(sum(starts) FILTER (member_id = b.network_id), 0)::BIGINT AS own_strms,
    coalesce(sum(starts), 0)::BIGINT AS branch_strms, count(DISTINCT visitor_id) AS branch_visitors
FROM branches b LEFT JOIN detail d ON d.month_id = b.month_id AND d.network_id = member_id
GROUP BY ALL
