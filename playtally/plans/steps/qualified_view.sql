SELECT day_dt, visitor_id, video_guid, is_live, duration_sec_qty, length_in_seconds, qualified FROM started_views
