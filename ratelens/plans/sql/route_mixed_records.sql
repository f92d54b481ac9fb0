-- Record kind from the keys a line carries (first rule wins) and whether it is misfiled.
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
),
k AS (
    SELECT line_id, file,
           CASE WHEN j IS NULL THEN 'invalid'
                WHEN json_exists(j, '$.business_id') AND json_exists(j, '$.name') THEN 'business'
                WHEN json_exists(j, '$.review_id') THEN 'review'
                WHEN json_exists(j, '$.user_id') THEN 'user'
                WHEN json_exists(j, '$.business_id') AND json_exists(j, '$.date') THEN 'checkin'
                ELSE 'other' END AS kind
    FROM s
)
SELECT line_id, file, kind,
       kind IN ('business', 'review', 'user', 'checkin')
       AND kind IS DISTINCT FROM CASE file WHEN 'business.json' THEN 'business' WHEN 'review.json' THEN 'review'
                                           WHEN 'user.json' THEN 'user' WHEN 'checkin.json' THEN 'checkin' END AS misfiled
FROM k
