SELECT strftime(day_dt::DATE, '%Y%m')::INT AS month_id, t_platform, ep_type, sub_or_not, count(*) AS viewings,
    sum(new_sec_calc) / 60 AS content_min, sum(new_ad_sec_calc) / 60 AS ad_min,
    60 * sum(new_ad_sec_calc) / sum(new_sec_calc) AS ad_min_per_hour,
    avg((new_ad_sec_calc = 0)::INT) AS ad_free_share
FROM stage_4
WHERE new_sec_calc > 0 AND new_ad_sec_calc IS NOT NULL
GROUP BY ALL
