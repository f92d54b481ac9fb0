-- Typed review rows from usable review.json lines.
WITH f AS (
    SELECT line_id, file, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM feed_lines
),
p AS (
    SELECT line_id, file, t,
           CASE WHEN json_type(TRY_CAST(t AS JSON)) = 'OBJECT' THEN TRY_CAST(t AS JSON) END AS j
    FROM f
),
s AS (
    SELECT *,
           CASE WHEN t = '' THEN 'blank'
                WHEN j IS NULL THEN 'not_object'
                WHEN coalesce(CASE file
                        WHEN 'review.json' THEN json_type(j, '$.review_id') = 'VARCHAR' AND json_extract_string(j, '$.review_id') <> ''
                        WHEN 'user.json' THEN json_type(j, '$.user_id') = 'VARCHAR' AND json_extract_string(j, '$.user_id') <> ''
                        ELSE json_type(j, '$.business_id') = 'VARCHAR' AND json_extract_string(j, '$.business_id') <> '' END, false)
                     THEN NULL
                ELSE 'missing_id' END AS reason
    FROM p
)
SELECT line_id,
       json_extract_string(j, '$.review_id') AS review_id,
       json_extract_string(j, '$.user_id') AS user_id,
       json_extract_string(j, '$.business_id') AS business_id,
       TRY_CAST(json_extract_string(j, '$.stars') AS DOUBLE) AS stars,
       json_extract_string(j, '$.text') AS text,
       json_extract_string(j, '$.date') AS date
FROM s WHERE file = 'review.json' AND reason IS NULL
