SELECT grouping(month_id, region, t_platform, ep_type)::INT AS rollup_level, month_id, region, t_platform, ep_type,
    sum(strms)::BIGINT AS strms, sum(duration_min_qty) AS duration_min_qty, sum(cont_ad_min_qty) AS cont_ad_min_qty,
    sum(avail_length) AS avail_length, sum(duration_min_qty) / nullif(sum(strms), 0) AS min_per_strm
FROM (SELECT *, strftime(day_dt::DATE, '%Y%m')::INT AS month_id FROM kpi)
GROUP BY CUBE (month_id, region, t_platform, ep_type)
HAVING count(*) > 0
