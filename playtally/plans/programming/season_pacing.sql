WITH episodes AS (
    SELECT * FROM entries WHERE primary_category_nm = 'Full Episodes' AND series IS NOT NULL AND season_nbr IS NOT NULL
),
weeks AS (
    SELECT series, season_nbr, unnest(range(1, 100))::INT AS week_nbr, min(air_dt) AS premiere_dt
    FROM episodes
    GROUP BY series, season_nbr
),
totals AS (
    SELECT weeks.*,
        coalesce(sum(starts) FILTER (week_nbr = 1 OR day_dt >= premiere_dt + 7 * (week_nbr - 1)), 0)::BIGINT AS strms,
        coalesce(sum(starts), 0)::BIGINT AS to_date_strms
    FROM weeks
    JOIN episodes USING (series, season_nbr)
    LEFT JOIN detail ON detail.video_guid = episodes.video_guid AND day_dt < premiere_dt + 7 * week_nbr
    WHERE premiere_dt >= DATE '2023-01-01' AND premiere_dt + 7 * week_nbr - 1 <= DATE '2024-06-30'
    GROUP BY ALL
)
SELECT totals.*, prior.to_date_strms AS prior_strms,
    if(prior.to_date_strms > 0, totals.to_date_strms / prior.to_date_strms, NULL) AS pace
FROM totals
LEFT JOIN totals prior
    ON (prior.series, prior.season_nbr + 1, prior.week_nbr) = (totals.series, totals.season_nbr, totals.week_nbr)
