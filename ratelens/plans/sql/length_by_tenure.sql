-- Per calendar years active: half-up mean of the per-user-year avg_review_len means, distinct users.
WITH u AS (SELECT DISTINCT ON (user_id) user_id, yelping_since FROM users),
g AS (
    SELECT user_id,
           CASE WHEN length(date) >= 4 THEN substr(date, 1, 4) ELSE '' END AS year,
           count(*) AS n,
           sum(CAST(round(coalesce(stars, 0) * 100) AS BIGINT)) AS star_units,
           sum(coalesce(length(text), 0)) AS len_sum
    FROM reviews WHERE user_id IS NOT NULL AND user_id <> ''
    GROUP BY 1, 2
),
h AS (
    SELECT g.user_id, g.year,
           CASE WHEN u.user_id IS NULL THEN '' ELSE u.yelping_since END AS yelping_since,
           CAST(g.n AS BIGINT) AS review_count,
           sign(g.star_units) * ((2 * abs(g.star_units) + g.n) // (2 * g.n)) / 100.0 AS avg_stars,
           ((200 * g.len_sum + g.n) // (2 * g.n)) / 100.0 AS avg_review_len
    FROM g LEFT JOIN u USING (user_id)
),
t AS (
    SELECT *, TRY_CAST(year AS INTEGER) - TRY_CAST(substr(yelping_since, 1, 4) AS INTEGER) AS years_active
    FROM h
),
k AS (SELECT years_active, user_id, CAST(round(avg_review_len * 100) AS BIGINT) AS units FROM t WHERE years_active >= 0)
SELECT CAST(years_active AS INTEGER) AS years_active,
       CAST(((2 * sum(units) + count(*)) // (2 * count(*))) / 100.0 AS DOUBLE) AS avg_len_evolution,
       CAST(count(DISTINCT user_id) AS BIGINT) AS user_count
FROM k GROUP BY years_active
