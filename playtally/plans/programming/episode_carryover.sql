WITH episodes AS (
    SELECT DISTINCT series, season_nbr, episode_nbr
    FROM entries
    WHERE primary_category_nm = 'Full Episodes' AND series IS NOT NULL AND season_nbr IS NOT NULL
        AND episode_nbr IS NOT NULL
),
successions AS (
    SELECT *, lead(season_nbr) OVER in_order AS next_season_nbr, lead(episode_nbr) OVER in_order AS next_episode_nbr
    FROM episodes
    WINDOW in_order AS (PARTITION BY series ORDER BY season_nbr, episode_nbr)
    QUALIFY next_season_nbr IS NOT NULL
),
firsts AS (
    SELECT series, season_nbr, episode_nbr, visitor_id, min(day_dt) AS first_dt
    FROM catalogued
    WHERE primary_category_nm = 'Full Episodes' AND visitor_id IS NOT NULL AND day_dt IS NOT NULL
    GROUP BY ALL
),
counts AS (
    SELECT s.*, count(a.visitor_id) AS visitors, count(*) FILTER (b.first_dt - a.first_dt BETWEEN 0 AND 35) AS carried
    FROM successions s
    LEFT JOIN firsts a ON a.series = s.series AND a.season_nbr = s.season_nbr AND a.episode_nbr = s.episode_nbr
    LEFT JOIN firsts b ON b.series = s.series AND b.season_nbr = next_season_nbr AND b.episode_nbr = next_episode_nbr
        AND b.visitor_id = a.visitor_id
    GROUP BY ALL
)
SELECT *, carried / nullif(visitors, 0) AS carry_rate FROM counts
