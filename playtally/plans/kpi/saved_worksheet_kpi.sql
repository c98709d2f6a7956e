WITH records AS (
    SELECT filter_name, row_number() OVER (ORDER BY sheet_row) AS place FROM rule_sheet WHERE sheet_nm = 'clickstream_bq'
),
winners AS (SELECT filter_name, min(place)::INT AS record_nbr FROM records GROUP BY ALL),
keyed AS (
    FROM (SELECT * EXCLUDE (day_dt, cont_ad_min_qty, avail_length) FROM kpi)
    UNPIVOT INCLUDE NULLS (rule_value FOR filter_name IN (COLUMNS(* EXCLUDE (strms, duration_min_qty))))
)
SELECT filter_name, rule_value, record_nbr, count(*) AS kpi_rows, sum(strms)::BIGINT AS strms,
    sum(duration_min_qty) AS duration_min_qty
FROM keyed JOIN winners USING (filter_name)
GROUP BY ALL
