SELECT day_dt, rsid, video_title_nm, report_row_id, video_views, seconds_viewed, delivered_ts FROM latest_report
