-- Per trimmed city: busiest hour (ties: smallest hour text), its visits, and all visits.
WITH p AS (
    SELECT business_id,
           string_split(regexp_replace(unnest(string_split(date, ',')), '^\s+|\s+$', '', 'g'), ' ') AS parts
    FROM checkins
),
v AS (
    SELECT business_id, split_part(parts[2], ':', 1) AS hour
    FROM p WHERE len(parts) >= 2
),
b AS (
    SELECT business_id, regexp_replace(city, '^\s+|\s+$', '', 'g') AS city
    FROM (SELECT DISTINCT ON (business_id) business_id, city FROM businesses)
    WHERE city IS NOT NULL AND regexp_replace(city, '^\s+|\s+$', '', 'g') <> ''
),
per_hour AS (
    SELECT b.city, v.hour, count(*) AS visits FROM v JOIN b USING (business_id) GROUP BY 1, 2
)
SELECT city, hour AS peak_hour, CAST(visits AS BIGINT) AS peak_visits, CAST(total AS BIGINT) AS total_visits
FROM (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY visits DESC, hour ASC) AS pos,
           sum(visits) OVER (PARTITION BY city) AS total
    FROM per_hour
)
WHERE pos = 1
