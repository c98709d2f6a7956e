WITH deciding AS (
    SELECT * FROM content_changes
    WHERE src_video_guid IS NOT NULL AND change_ts IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY src_video_guid ORDER BY change_ts DESC, change_id DESC) = 1
)
SELECT src_video_guid, length_in_seconds, primary_category_nm, video_series_nm, video_title, change_ts
FROM deciding
WHERE change_type = 'upsert'
UNION ALL
SELECT src_video_guid, length_in_seconds, primary_category_nm, video_series_nm, video_title, NULL
FROM entries ANTI JOIN deciding USING (src_video_guid)
