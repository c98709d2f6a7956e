SELECT content_id, video_air_dt_ut,
    timezone('America/New_York', timezone('UTC', video_air_dt_ut))::DATE::VARCHAR AS video_air_dt_et
FROM video_content
