WITH RECURSIVE lists AS (SELECT series, list(visitor_id) AS visitors FROM audiences GROUP BY series),
picks (pick_nbr, series, audience, added, reached) AS (
    SELECT 0, NULL::VARCHAR, 0::BIGINT, 0::BIGINT, []::BIGINT[]
    UNION ALL
    SELECT pick_nbr + 1, lists.series, len(visitors), list_unique(reached || visitors) - len(reached) AS gain,
        list_distinct(reached || visitors)
    FROM picks JOIN lists ON list_unique(reached || visitors) > len(reached)
    WHERE pick_nbr < 10
    QUALIFY row_number() OVER (ORDER BY gain DESC, lists.series) = 1
)
SELECT pick_nbr, series, audience, added, len(reached) AS reach,
    len(reached) / (SELECT count(DISTINCT visitor_id) FROM audiences) AS reach_share
FROM picks
WHERE pick_nbr > 0
