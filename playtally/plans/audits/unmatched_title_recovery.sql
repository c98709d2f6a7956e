-- Characters are compared as list items, because DuckDB's edit distance counts bytes.
WITH titles AS (
    SELECT *,
        trim(regexp_replace(
            translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' +', ' ', 'g'
        ), ' ') AS plain
    FROM (
        SELECT v25_video_title_nm AS title, count(*) AS row_cnt
        FROM detail ANTI JOIN entries USING (video_guid)
        GROUP BY ALL
        UNION ALL BY NAME
        SELECT video_title AS title, content_id, video_guid FROM entries
    )
    WHERE plain <> ''
),
compared AS (
    SELECT s.title, k.content_id, k.video_guid, s.plain AS a, k.plain AS b,
        list_position([pair[1] IS DISTINCT FROM pair[2] FOR pair IN list_zip(split(a, ''), split(b, ''))], true)
            AS first
    FROM titles s JOIN titles k ON abs(length(s.plain) - length(k.plain)) <= 1
    WHERE s.row_cnt IS NOT NULL AND k.content_id IS NOT NULL
),
matches AS (
    SELECT title, content_id, video_guid, (a <> b)::INT AS distance
    FROM compared
    WHERE a = b OR a[first + 1:] IN (b[first + 1:], b[first:]) OR a[first:] = b[first + 1:]
    QUALIFY distance = min(distance) OVER (PARTITION BY title)
)
SELECT title, row_cnt, count(m.content_id) AS candidates, distance, arg_max(m.video_guid, m.content_id) AS video_guid
FROM titles LEFT JOIN matches m USING (title)
WHERE row_cnt IS NOT NULL
GROUP BY ALL
