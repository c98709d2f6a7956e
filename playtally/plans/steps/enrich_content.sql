SELECT video_detail.*, content_id, video_title, video_series_nm, primary_category_nm, length_in_seconds
FROM video_detail LEFT JOIN video_content ON v31_mpx_reference_guid = src_video_guid
