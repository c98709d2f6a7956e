SELECT day_dt, visitor_id, reg_cookie, v31_mpx_reference_guid, video_air_dt_et, new_sec_calc, new_ad_sec_calc,
    cont_ad_sec, media_start_cnt, region, gojivcaca, t_device, t_platform, mvpd_provider, caca_partner, t_series,
    ep_type, vid_form, t_behind_paywall, sub_or_not, discard_or_not, t_daypart, gt10str, sea_no, ent_or_not
FROM stage_4
