SELECT * FROM video_detail WHERE (v1_brand_nm LIKE 'news_site_%' OR v1_brand_nm LIKE '%sports_site_%') IS NOT TRUE
