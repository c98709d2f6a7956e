SELECT day_dt, video_air_dt_et, length_in_seconds, primary_category_nm, category_level1_nm, video_content_owner_nm,
    new_sec_calc, new_ad_sec_calc, region, mvpd_provider, gojivcaca, t_platform, ep_type,
    cont_ad_sec, gt10str, caca_partner, vid_form, t_behind_paywall, sub_or_not, t_device, t_series, discard_or_not,
    media_start_cnt, t_daypart, sea_no, ent_or_not
FROM stage_4
