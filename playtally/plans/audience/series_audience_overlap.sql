WITH sized AS (SELECT *, count(*) OVER (PARTITION BY series) AS size FROM audiences),
pairs AS (
    SELECT a.series, b.series AS other_series, count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sized a JOIN sized b ON b.visitor_id = a.visitor_id AND b.series <> a.series
    GROUP BY a.series, b.series, a.size, b.size
)
SELECT series, row_number() OVER (PARTITION BY series ORDER BY jaccard DESC, other_series)::INT AS neighbour_rank,
    other_series, shared, jaccard
FROM pairs
QUALIFY neighbour_rank <= 5
