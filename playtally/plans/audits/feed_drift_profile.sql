WITH counts AS (
    SELECT month_id, column_nm, value, count(*) AS n
    FROM (
        SELECT month_id, v1_brand_nm, v9_rsid, v15_user_status_cd, v25_video_title_nm, v31_mpx_reference_guid,
            v32_video_partner_cd, v69_registration_id_nbr, v_behind_paywall_ind, device_os_nm, device_type_nm,
            mobile_device_nm, geo_country_cd
        FROM detail
        WHERE day_dt IS NOT NULL
    ) UNPIVOT INCLUDE NULLS (value FOR column_nm IN (COLUMNS(* EXCLUDE month_id)))
    GROUP BY ALL
),
shares AS (
    SELECT *,
        n / sum(n) OVER (PARTITION BY month_id, column_nm) AS share,
        value IS NOT NULL AND month_id = min(month_id) OVER (PARTITION BY column_nm, value) AS is_new,
        if(month_id % 100 = 12, month_id + 89, month_id + 1) AS next_month_id
    FROM counts
),
moves AS (
    SELECT month_id, column_nm, value, abs(sum(share)) AS moved, bool_or(share < 0) AS has_prior
    FROM (
        SELECT month_id, column_nm, value, share FROM shares
        UNION ALL
        SELECT next_month_id, column_nm, value, -share FROM shares
    )
    GROUP BY ALL
),
drifts AS (SELECT month_id, column_nm, if(bool_or(has_prior), sum(moved) / 2, NULL) AS drift FROM moves GROUP BY ALL)
SELECT month_id, column_nm,
    coalesce(sum(share) FILTER (value IS NULL), 0) AS null_share,
    count(value) AS value_cnt,
    count(*) FILTER (is_new) AS new_values,
    coalesce(sum(n) FILTER (is_new), 0)::BIGINT AS new_rows,
    first(value ORDER BY n DESC, value) FILTER (is_new) AS top_new_value,
    drift
FROM shares JOIN drifts USING (month_id, column_nm)
GROUP BY ALL
