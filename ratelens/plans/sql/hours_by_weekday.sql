-- Per weekday: listed and parsed hours entries, mean open hours and entries closing before opening.
WITH e AS (
    SELECT unnest(map_keys(hours)) AS day, unnest(map_values(hours)) AS v
    FROM (SELECT DISTINCT ON (business_id) business_id, hours FROM businesses WHERE hours IS NOT NULL)
),
m AS (
    SELECT upper(substr(regexp_replace(day, '^\s+|\s+$', '', 'g'), 1, 1))
           || lower(substr(regexp_replace(day, '^\s+|\s+$', '', 'g'), 2)) AS day,
           CASE WHEN len(string_split(v, '-')) = 2
                 AND len(string_split(string_split(v, '-')[1], ':')) >= 2
                 AND len(string_split(string_split(v, '-')[2], ':')) >= 2
                THEN (TRY_CAST(string_split(string_split(v, '-')[2], ':')[1] AS INTEGER) * 60
                      + TRY_CAST(string_split(string_split(v, '-')[2], ':')[2] AS INTEGER))
                   - (TRY_CAST(string_split(string_split(v, '-')[1], ':')[1] AS INTEGER) * 60
                      + TRY_CAST(string_split(string_split(v, '-')[1], ':')[2] AS INTEGER))
           END AS minutes
    FROM e
)
SELECT day, CAST(count(*) AS BIGINT) AS listed, CAST(count(minutes) AS BIGINT) AS parsed,
       avg(minutes) / 60.0 AS avg_hours, CAST(count(*) FILTER (WHERE minutes < 0) AS BIGINT) AS overnight
FROM m GROUP BY day
