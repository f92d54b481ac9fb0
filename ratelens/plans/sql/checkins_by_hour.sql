-- Visits per hour text (text before the first ':' of the piece's second space-separated part).
WITH p AS (
    SELECT business_id,
           string_split(regexp_replace(unnest(string_split(date, ',')), '^\s+|\s+$', '', 'g'), ' ') AS parts
    FROM checkins
),
v AS (
    SELECT business_id, split_part(parts[2], ':', 1) AS hour
    FROM p WHERE len(parts) >= 2
)
SELECT hour, CAST(count(*) AS BIGINT) AS checkin_count FROM v GROUP BY hour
