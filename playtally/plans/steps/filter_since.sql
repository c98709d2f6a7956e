SELECT * FROM video_detail WHERE day_dt >= DATE '2023-01-01'
