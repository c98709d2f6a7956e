WITH RECURSIVE lineage (video_guid, root_guid, depth) AS (
    SELECT video_guid, video_guid, 0
    FROM entries
    WHERE parent_video_guid IS NULL OR parent_video_guid NOT IN (SELECT video_guid FROM entries)
    UNION ALL
    SELECT e.video_guid, root_guid, depth + 1 FROM lineage l JOIN entries e ON e.parent_video_guid = l.video_guid
),
members AS (
    SELECT video_guid, root_guid, depth, coalesce(sum(starts), 0)::BIGINT AS strms
    FROM entries LEFT JOIN lineage USING (video_guid) LEFT JOIN detail USING (video_guid)
    GROUP BY ALL
)
SELECT *, if(root_guid IS NULL, NULL, sum(strms) OVER (PARTITION BY root_guid))::BIGINT AS family_strms FROM members
