SELECT * FROM video_detail
