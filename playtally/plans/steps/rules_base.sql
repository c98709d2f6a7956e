SELECT day_dt, video_air_dt_et, length_in_seconds, primary_category_nm, category_level1_nm, video_content_owner_nm,
    video_title, v25_video_title_nm, v31_mpx_reference_guid, v32_video_partner_cd, hb_video_init_cnt, media_start_cnt,
    v1_brand_nm, v9_rsid, v15_user_status_cd, v_behind_paywall_ind, device_os_nm, device_type_nm, mobile_device_nm,
    duration_sec_qty, ad_duration_sec_qty, reg_cookie, video_series_nm,
    new_sec_calc, new_ad_sec_calc, region, mvpd_provider, gojivcaca, t_platform, ep_type
FROM stage_1
