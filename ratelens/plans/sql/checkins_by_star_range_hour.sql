-- Visits per (half-star band of rated businesses, hour text).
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
    SELECT DISTINCT ON (business_id) business_id, stars
    FROM businesses WHERE stars IS NOT NULL
)
SELECT printf('%.1f - %.1f', floor(b.stars * 2 + 0.5) / 2, floor(b.stars * 2 + 0.5) / 2 + 0.5) AS star_range,
       v.hour,
       CAST(count(*) AS BIGINT) AS visits
FROM v JOIN b USING (business_id)
GROUP BY 1, 2
