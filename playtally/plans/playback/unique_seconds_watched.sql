WITH beats AS (
    SELECT * FROM unique_events
    WHERE visitor_id IS NOT NULL AND video_guid IS NOT NULL AND watched_sec BETWEEN 1 AND 600
        AND playhead_sec >= watched_sec
),
seen AS (
    SELECT DISTINCT visitor_id, video_guid, unnest(range(playhead_sec - watched_sec, playhead_sec)) AS sec FROM beats
),
pieces AS (
    SELECT visitor_id, video_guid, piece, count(*) AS piece_sec
    FROM (SELECT *, sec - row_number() OVER (PARTITION BY visitor_id, video_guid ORDER BY sec) AS piece FROM seen)
    GROUP BY ALL
),
played AS (SELECT visitor_id, video_guid, sum(watched_sec)::BIGINT AS played_sec FROM beats GROUP BY ALL)
SELECT played.*, sum(piece_sec)::BIGINT AS unique_sec, count(*) AS stretches, max(piece_sec) AS longest_sec
FROM played JOIN pieces USING (visitor_id, video_guid)
GROUP BY ALL
