-- One row per well-formed 'yyyy-MM-dd HH:mm:ss' visit piece.
WITH p AS (
    SELECT business_id, regexp_replace(unnest(string_split(date, ',')), '^\s+|\s+$', '', 'g') AS piece
    FROM checkins
)
SELECT business_id,
       try_strptime(piece, '%Y-%m-%d %H:%M:%S') AS visit_time,
       CAST(hour(try_strptime(piece, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS hour
FROM p
WHERE regexp_full_match(piece, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  AND try_strptime(piece, '%Y-%m-%d %H:%M:%S') IS NOT NULL
