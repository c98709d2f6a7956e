-- The old sheet's results are worked out once per distinct source row and matched to the new ones by value.
WITH old_1 AS (
    SELECT ms.* REPLACE (ms.day_dt::VARCHAR AS day_dt), vc.* EXCLUDE (device_type_nm),
        to_json(ms)::VARCHAR AS source_row, v69_registration_id_nbr AS reg_cookie,
        timezone('America/New_York', timezone('UTC', video_air_dt_ut))::DATE::VARCHAR AS video_air_dt_et,
        ${clickstream.new_sec_calc} AS new_sec_calc, ${clickstream.new_ad_sec_calc} AS new_ad_sec_calc,
        ${clickstream.region} AS region, ${clickstream.mvpd_provider} AS mvpd_provider,
        ${clickstream.gojivcaca} AS gojivcaca, ${clickstream.t_platform} AS t_platform,
        ${clickstream.ep_type} AS ep_type
    FROM (SELECT DISTINCT * FROM counted) ms LEFT JOIN video_content vc ON v31_mpx_reference_guid = src_video_guid
),
old_2 AS (
    SELECT *, ${clickstream.cont_ad_sec} AS cont_ad_sec, ${clickstream.gt10str} AS gt10str,
        ${clickstream.caca_partner} AS caca_partner, ${clickstream.vid_form} AS vid_form,
        ${clickstream.t_behind_paywall} AS t_behind_paywall, ${clickstream.sub_or_not} AS sub_or_not,
        ${clickstream.t_device} AS t_device, ${clickstream.t_series} AS t_series,
        ${clickstream.discard_or_not} AS discard_or_not
    FROM old_1
),
old_3 AS (
    SELECT * REPLACE (${clickstream.media_start_cnt} AS media_start_cnt), ${clickstream.t_daypart} AS t_daypart
    FROM old_2
),
old_4 AS (SELECT *, ${clickstream.sea_no} AS sea_no, ${clickstream.ent_or_not} AS ent_or_not FROM old_3),
results AS (
    SELECT is_new, source_row, content_id, filter_name, result, coalesce(media_start_cnt, 0) AS starts
    FROM (SELECT *, false AS is_new FROM old_4 UNION ALL BY NAME SELECT *, true AS is_new FROM stage_4)
    UNPIVOT INCLUDE NULLS (result FOR filter_name IN (
        region, gojivcaca, t_device, t_platform, mvpd_provider, caca_partner, t_series, ep_type, vid_form,
        t_behind_paywall, sub_or_not, discard_or_not, t_daypart, gt10str, sea_no, ent_or_not
    ))
)
SELECT o.filter_name, o.result AS old_value, n.result AS new_value, count(*) AS row_cnt,
    sum(o.starts)::BIGINT AS old_strms, sum(n.starts)::BIGINT AS new_strms
FROM results o
JOIN results n
    ON o.source_row = n.source_row AND o.content_id IS NOT DISTINCT FROM n.content_id AND o.filter_name = n.filter_name
WHERE NOT o.is_new AND n.is_new AND o.result IS DISTINCT FROM n.result
GROUP BY ALL
