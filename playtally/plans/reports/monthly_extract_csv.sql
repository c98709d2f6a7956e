WITH monthly AS (
    SELECT month_id, v1_brand_nm, year(day_dt)::INT AS year_nbr, month(day_dt)::INT AS month_nbr,
        sum(if(device_type_nm = 'Mobile', starts, 0))::BIGINT AS mobile_strms,
        sum(if(device_type_nm = 'Desktop', starts, 0))::BIGINT AS desktop_strms,
        sum(if(device_type_nm = 'OTT', starts, 0))::BIGINT AS ott_strms,
        sum(if(device_type_nm IN ('Mobile', 'Desktop', 'OTT'), 0, starts))::BIGINT AS other_strms
    FROM detail
    WHERE day_dt < DATE '2024-07-01'
    GROUP BY ALL
)
SELECT *, (
    SELECT sum(p.mobile_strms + p.desktop_strms + p.ott_strms + p.other_strms)::BIGINT
    FROM monthly p
    WHERE p.v1_brand_nm IS NOT DISTINCT FROM m.v1_brand_nm
        AND (m.year_nbr - p.year_nbr) * 12 + m.month_nbr - p.month_nbr BETWEEN 0 AND 2
) AS strms_3m
FROM monthly m
