-- Well-formed visits per ISO weekday (1 = Monday) and hour of day.
WITH p AS (
    SELECT regexp_replace(unnest(string_split(date, ',')), '^\s+|\s+$', '', 'g') AS piece
    FROM checkins
),
v AS (
    SELECT try_strptime(piece, '%Y-%m-%d %H:%M:%S') AS t
    FROM p
    WHERE regexp_full_match(piece, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
)
SELECT CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS visits
FROM v WHERE t IS NOT NULL
GROUP BY 1, 2
