WITH steps AS (
    SELECT video_guid, playback_id, playhead_sec, watched_sec, length_in_seconds, unnest(range(20))::INT AS step_nbr
    FROM player_events JOIN entries USING (video_guid)
    WHERE playback_id IS NOT NULL AND playhead_sec IS NOT NULL AND watched_sec BETWEEN 1 AND 600
        AND length_in_seconds > 0
),
counts AS (
    SELECT video_guid, step_nbr, position_sec, count(DISTINCT playback_id) AS playbacks,
        count(DISTINCT playback_id) FILTER (playhead_sec::HUGEINT - position_sec BETWEEN 1 AND watched_sec) AS present
    FROM (SELECT *, (length_in_seconds::HUGEINT * step_nbr // 20)::BIGINT AS position_sec FROM steps)
    GROUP BY video_guid, step_nbr, position_sec
)
SELECT *, present / playbacks AS retention FROM counts
