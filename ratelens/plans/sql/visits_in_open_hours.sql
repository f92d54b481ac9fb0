-- Per business with hours: visits, and those that some opening interval covers.
WITH b AS (SELECT DISTINCT ON (business_id) business_id, hours FROM businesses WHERE hours IS NOT NULL),
entries AS (SELECT business_id, unnest(map_entries(hours)) AS e FROM b),
parts AS (
    SELECT business_id,
           list_position(['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday'], lower(trim(e.key))) - 1 AS day,
           regexp_extract(e.value, '^(\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$', ['a', 'b', 'c', 'd']) AS t
    FROM entries
),
clocks AS (
    SELECT business_id, day, CAST(t.a AS INTEGER) * 60 + CAST(t.b AS INTEGER) AS opens, CAST(t.c AS INTEGER) * 60 + CAST(t.d AS INTEGER) AS closes
    FROM parts
    WHERE day >= 0 AND t.a <> '' AND greatest(CAST(t.a AS INTEGER), CAST(t.c AS INTEGER)) <= 24
      AND greatest(CAST(t.b AS INTEGER), CAST(t.d AS INTEGER)) <= 59
),
intervals AS (
    SELECT business_id, day * 1440 + opens AS opens, day * 1440 + closes + CASE WHEN closes <= opens THEN 1440 ELSE 0 END AS closes
    FROM clocks
),
p AS (
    SELECT business_id, regexp_replace(unnest(string_split(date, ',')), '^\s+|\s+$', '', 'g') AS piece FROM checkins
),
v AS (
    SELECT row_number() OVER () AS id, business_id,
           (isodow(t) - 1) * 1440 + hour(t) * 60 + minute(t) AS m
    FROM (SELECT business_id, try_strptime(piece, '%Y-%m-%d %H:%M:%S') AS t FROM p
          WHERE regexp_full_match(piece, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'))
    WHERE t IS NOT NULL
),
covered AS (
    SELECT DISTINCT id FROM v JOIN intervals i USING (business_id)
    WHERE (m >= opens AND m < closes) OR (m + 10080 < closes)
)
SELECT business_id, count(*) AS visits, count(c.id) AS visits_open, count(c.id) / count(*) AS open_share
FROM v JOIN b USING (business_id) LEFT JOIN covered c USING (id)
GROUP BY business_id
