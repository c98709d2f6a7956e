SELECT * FROM video_detail WHERE v9_rsid IS DISTINCT FROM 'suite_blocked'
