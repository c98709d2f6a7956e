SELECT day_dt, visitor_id, network_id, media_start_cnt, effective_date, network_nm, business_unit_nm
FROM (
    SELECT *, (SELECT max(s.effective_date) FROM snapshots s WHERE s.effective_date <= day_dt) AS effective_date
    FROM video_detail
)
LEFT JOIN snapshots USING (effective_date, network_id)
