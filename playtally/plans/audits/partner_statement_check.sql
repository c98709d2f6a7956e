WITH claims AS (
    SELECT partner_cd, day_dt, video_guid, sum(strms) AS claimed FROM statement_lines WHERE status = 'ok' GROUP BY ALL
),
counts AS (
    SELECT v32_video_partner_cd AS partner_cd, day_dt, video_guid, sum(greatest(starts, 0)) AS own
    FROM detail
    WHERE v32_video_partner_cd IN (SELECT partner_cd FROM partner_lines) AND day_dt IS NOT NULL
        AND video_guid IS NOT NULL
    GROUP BY ALL
),
items AS (
    SELECT partner_cd, day_dt, coalesce(claimed, 0) AS claimed, coalesce(own, 0) AS own
    FROM claims FULL JOIN counts USING (partner_cd, day_dt, video_guid)
)
SELECT partner_cd, strftime(day_dt, '%Y%m')::INT AS month_id, count(*) AS item_cnt,
    count(*) FILTER (claimed <> own) AS disputed, sum(claimed)::BIGINT AS claimed_strms, sum(own)::BIGINT AS own_strms,
    sum(greatest(claimed - own, 0))::BIGINT AS over_strms, sum(greatest(own - claimed, 0))::BIGINT AS under_strms
FROM items
GROUP BY ALL
