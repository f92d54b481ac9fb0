-- Typed business rows from usable business.json lines.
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
       json_extract_string(j, '$.business_id') AS business_id,
       json_extract_string(j, '$.name') AS name,
       json_extract_string(j, '$.city') AS city,
       json_extract_string(j, '$.state') AS state,
       TRY_CAST(json_extract_string(j, '$.stars') AS DOUBLE) AS stars,
       CASE WHEN json_type(j, '$.categories') = 'ARRAY' THEN TRY_CAST(j->'$.categories' AS VARCHAR[])
            WHEN json_type(j, '$.categories') = 'VARCHAR' THEN
                 list_filter(list_transform(string_split(json_extract_string(j, '$.categories'), ','),
                                            lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')
       END AS categories,
       TRY_CAST(j->'$.hours' AS MAP(VARCHAR, VARCHAR)) AS hours
FROM s WHERE file = 'business.json' AND reason IS NULL
