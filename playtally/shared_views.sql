-- Terms that the cross-check statements share.
WITH entries AS (
    SELECT *,
        src_video_guid AS video_guid,
        video_series_nm AS series,
        timezone('America/New_York', timezone('UTC', video_air_dt_ut))::DATE AS air_dt
    FROM video_content
    WHERE src_video_guid IS NOT NULL
    QUALIFY content_id = max(content_id) OVER (PARTITION BY src_video_guid)
),
detail AS (
    SELECT *,
        v31_mpx_reference_guid AS video_guid,
        strftime(day_dt, '%Y%m')::INT AS month_id,
        nullif(nullif(v69_registration_id_nbr, ''), '0') AS account,
        coalesce(media_start_cnt, 0) AS starts,
        coalesce(duration_sec_qty, 0) AS secs
    FROM video_detail
),
catalogued AS (
    SELECT detail.*, entries.* EXCLUDE (video_guid, device_type_nm) FROM detail JOIN entries USING (video_guid)
),
unique_events AS (
    SELECT DISTINCT *,
        timezone('America/New_York', timezone('UTC', event_ts))::DATE AS day_dt,
        greatest(coalesce(watched_sec, 0), 0) AS secs
    FROM player_events
),
counted AS (
    SELECT * FROM video_detail
    WHERE day_dt >= DATE '2023-01-01'
        AND coalesce(v32_video_partner_cd NOT IN ('blocked_partner', '-'), true)
        AND v9_rsid IS DISTINCT FROM 'suite_blocked'
        AND NOT coalesce(v1_brand_nm LIKE 'news_site_%' OR v1_brand_nm LIKE '%sports_site_%', false)
),
stage_1 AS (
    SELECT ms.* REPLACE (ms.day_dt::VARCHAR AS day_dt),
        vc.* EXCLUDE (device_type_nm),
        to_json(ms)::VARCHAR AS source_row,
        v69_registration_id_nbr AS reg_cookie,
        timezone('America/New_York', timezone('UTC', video_air_dt_ut))::DATE::VARCHAR AS video_air_dt_et,
        ${clickstream_bq.new_sec_calc} AS new_sec_calc,
        ${clickstream_bq.new_ad_sec_calc} AS new_ad_sec_calc,
        ${clickstream_bq.region} AS region,
        ${clickstream_bq.mvpd_provider} AS mvpd_provider,
        ${clickstream_bq.gojivcaca} AS gojivcaca,
        ${clickstream_bq.t_platform} AS t_platform,
        ${clickstream_bq.ep_type} AS ep_type
    FROM counted ms LEFT JOIN video_content vc ON v31_mpx_reference_guid = src_video_guid
),
stage_2 AS (
    SELECT *,
        ${clickstream_bq.cont_ad_sec} AS cont_ad_sec,
        ${clickstream_bq.gt10str} AS gt10str,
        ${clickstream_bq.caca_partner} AS caca_partner,
        ${clickstream_bq.vid_form} AS vid_form,
        ${clickstream_bq.t_behind_paywall} AS t_behind_paywall,
        ${clickstream_bq.sub_or_not} AS sub_or_not,
        ${clickstream_bq.t_device} AS t_device,
        ${clickstream_bq.t_series} AS t_series,
        ${clickstream_bq.discard_or_not} AS discard_or_not
    FROM stage_1
),
stage_3 AS (
    SELECT * REPLACE (${clickstream_bq.media_start_cnt} AS media_start_cnt), ${clickstream_bq.t_daypart} AS t_daypart
    FROM stage_2
),
stage_4 AS (
    SELECT *, ${clickstream_bq.sea_no} AS sea_no, ${clickstream_bq.ent_or_not} AS ent_or_not FROM stage_3
),
kpi_parts AS (
    SELECT load_ts, day_dt, region, gojivcaca, t_device, t_platform, mvpd_provider, caca_partner, t_series, ep_type,
        vid_form, t_behind_paywall, sub_or_not, discard_or_not, t_daypart, gt10str, sea_no, ent_or_not,
        media_start_cnt AS starts,
        new_sec_calc AS secs,
        cont_ad_sec AS secs_with_ads,
        if(media_start_cnt > 0, length_in_seconds, 0) AS secs_offered
    FROM stage_4
),
kpi AS (
    SELECT * EXCLUDE (load_ts, starts, secs, secs_with_ads, secs_offered),
        sum(starts)::BIGINT AS strms,
        sum(secs) / 60 AS duration_min_qty,
        sum(secs_with_ads) / 60 AS cont_ad_min_qty,
        sum(secs_offered) / 60 AS avail_length
    FROM kpi_parts
    GROUP BY ALL
),
classified_events AS (
    SELECT day_dt, event_type,
        ${default.new_sec_calc} AS new_sec_calc,
        ${default.t_platform} AS t_platform,
        ${default.ep_type} AS ep_type,
        ${default.t_series} AS t_series
    FROM unique_events ev LEFT JOIN entries vc USING (video_guid)
    WHERE event_ts IS NOT NULL
),
started_views AS (
    SELECT *,
        primary_category_nm IS NOT DISTINCT FROM 'Live' AS is_live,
        coalesce(if(is_live, secs > 600, length_in_seconds > 0 AND secs::HUGEINT * 10 > length_in_seconds), false)
            AS qualified
    FROM catalogued
    WHERE day_dt IS NOT NULL AND starts > 0
),
dated_report AS (
    SELECT *,
        if(regexp_full_match(report_dt, '\d{4}-\d\d?-\d\d?') AND report_dt >= '0001', try_cast(report_dt AS DATE), NULL)
            AS day_dt
    FROM suite_report
),
latest_report AS (
    SELECT * FROM dated_report
    WHERE day_dt IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY day_dt, rsid, video_title_nm ORDER BY delivered_ts DESC, report_row_id DESC) = 1
),
snapshots AS (
    SELECT * FROM (
        SELECT * REPLACE (try_cast(effective_date AS DATE) AS effective_date)
        FROM networks_archive
        WHERE regexp_full_match(effective_date, '\d{4}-\d\d?-\d\d?') AND effective_date >= '0001'
    )
    WHERE effective_date IS NOT NULL
    QUALIFY archive_id = max(archive_id) OVER (PARTITION BY effective_date, network_id)
),
statement_fields AS (
    SELECT line_id, partner_cd,
        '^' || array_to_string(['("(?:[^"]|"")*"|[^,"]*)' FOR n IN range(5)], ',') || '$' AS shape,
        regexp_matches(line_txt, shape) AS well_formed,
        [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_txt || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
        ] AS fields
    FROM partner_lines
    WHERE line_nbr <> 1
),
statement_lines AS (
    SELECT line_id, partner_cd,
        CASE
            WHEN well_formed IS NOT TRUE THEN 'malformed'
            WHEN NOT regexp_full_match(fields[1], '\d{4}-\d\d?-\d\d?') OR fields[1] < '0001'
                OR try_cast(fields[1] AS DATE) IS NULL THEN 'bad_date'
            WHEN fields[2] = '' THEN 'no_guid'
            WHEN NOT regexp_full_match(fields[4], '\d{1,12}') OR NOT regexp_full_match(fields[5], '\d{1,12}')
                THEN 'bad_number'
            ELSE 'ok'
        END AS status,
        if(status = 'ok', try_cast(fields[1] AS DATE), NULL) AS day_dt,
        if(status = 'ok', fields[2], NULL) AS video_guid,
        if(status = 'ok', nullif(fields[3], ''), NULL) AS title,
        if(status = 'ok', try_cast(fields[4] AS BIGINT), NULL) AS strms,
        if(status = 'ok', try_cast(fields[5] AS BIGINT), NULL) AS seconds
    FROM statement_fields
),
calendar AS (
    SELECT range::DATE AS day_dt FROM range(DATE '2023-01-01', DATE '2024-07-01', INTERVAL 1 DAY)
),
suite_calendar AS (
    SELECT v9_rsid, day_dt, count(load_ts) AS row_cnt
    FROM (SELECT DISTINCT v9_rsid FROM detail WHERE v9_rsid IS NOT NULL)
    JOIN calendar ON true
    LEFT JOIN detail USING (v9_rsid, day_dt)
    GROUP BY ALL
),
audiences AS (
    SELECT DISTINCT series, visitor_id FROM catalogued WHERE series IS NOT NULL AND visitor_id IS NOT NULL
),
viewing_days AS (
    SELECT day_dt, count(*) AS row_cnt FROM detail GROUP BY ALL
),
partner_days AS (
    SELECT day_dt, v32_video_partner_cd, sum(starts)::BIGINT AS strms, sum(secs)::BIGINT AS seconds
    FROM detail
    WHERE day_dt IS NOT NULL
    GROUP BY ALL
),
partners_in_june AS (
    SELECT month_id, v32_video_partner_cd AS partner, sum(starts)::BIGINT AS strms, sum(secs)::BIGINT AS seconds,
        sum(coalesce(ad_duration_sec_qty, 0))::BIGINT AS ad_seconds,
        count(DISTINCT visitor_id) AS visitors, count(DISTINCT video_guid) AS videos
    FROM detail
    WHERE month_id = 202406
    GROUP BY ALL
),
titles_to_date AS (
    SELECT *, (sum(strms) OVER so_far)::BIGINT AS mtd_strms, (sum(seconds) OVER so_far)::BIGINT AS mtd_seconds
    FROM (
        SELECT v25_video_title_nm AS title, day_dt, sum(starts)::BIGINT AS strms, sum(secs)::BIGINT AS seconds
        FROM detail
        WHERE day_dt IS NOT NULL
        GROUP BY ALL
    )
    WINDOW so_far AS (PARTITION BY title, last_day(day_dt) ORDER BY day_dt)
)
