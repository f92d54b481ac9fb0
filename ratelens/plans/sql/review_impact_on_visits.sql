-- Visits in the 30 days before and after reviews of each whole star.
WITH p AS (
    SELECT business_id, regexp_replace(unnest(string_split(date, ',')), '^\s+|\s+$', '', 'g') AS piece FROM checkins
),
v AS (
    SELECT business_id, CAST(try_strptime(piece, '%Y-%m-%d %H:%M:%S') AS DATE) AS day
    FROM p
    WHERE regexp_full_match(piece, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(piece, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
r AS (
    SELECT DISTINCT ON (review_id) review_id, business_id, CAST(floor(stars) AS INTEGER) AS star,
           CASE WHEN regexp_full_match(left(date, 10), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(left(date, 10) AS DATE) END AS day
    FROM reviews
),
used AS (
    SELECT * FROM r
    WHERE star BETWEEN 1 AND 5 AND business_id IN (SELECT business_id FROM v)
      AND day BETWEEN (SELECT min(day) + 30 FROM v) AND (SELECT max(day) - 30 FROM v)
),
near AS (
    SELECT star, review_id, count(*) FILTER (v.day < used.day) AS b, count(*) FILTER (v.day > used.day) AS a
    FROM used LEFT JOIN v ON v.business_id = used.business_id AND v.day BETWEEN used.day - 30 AND used.day + 30
    GROUP BY ALL
)
SELECT star, count(*) AS reviews, sum(b)::BIGINT AS visits_before, sum(a)::BIGINT AS visits_after,
       sum(a) / nullif(sum(b), 0) - 1 AS change
FROM near GROUP BY star
