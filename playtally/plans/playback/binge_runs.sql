WITH starts AS (
    SELECT *,
        series = lag(series) OVER in_order AND season_nbr = lag(season_nbr) OVER in_order
            AND episode_nbr::BIGINT - 1 = lag(episode_nbr) OVER in_order
            AND event_ts <= lag(event_ts) OVER in_order + INTERVAL 2 HOUR AS continues
    FROM unique_events JOIN entries USING (video_guid)
    WHERE event_type = 'start' AND visitor_id IS NOT NULL AND event_ts IS NOT NULL
        AND primary_category_nm = 'Full Episodes' AND series IS NOT NULL AND season_nbr IS NOT NULL
        AND episode_nbr IS NOT NULL
    WINDOW in_order AS (PARTITION BY visitor_id ORDER BY event_ts, event_id)
),
runs AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY visitor_id ORDER BY event_ts, event_id) AS run
    FROM starts
)
SELECT arg_min(event_id, episode_nbr) AS first_event_id, visitor_id, series, season_nbr,
    min(episode_nbr) AS first_episode, count(*) AS episodes, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM runs
GROUP BY visitor_id, run, series, season_nbr
HAVING count(*) >= 2
