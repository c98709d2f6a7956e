SELECT * FROM video_detail WHERE (v32_video_partner_cd IN ('blocked_partner', '-')) IS NOT TRUE
