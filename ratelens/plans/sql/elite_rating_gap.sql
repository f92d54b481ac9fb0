-- Per trimmed city: rated reviews and mean rating of elite-year reviewers vs other known reviewers.
WITH u AS (
    SELECT user_id, coalesce(regexp_replace(elite, '^\s+|\s+$', '', 'g'), '') <> '' AS is_elite
    FROM (SELECT DISTINCT ON (user_id) user_id, elite FROM users)
),
b AS (
    SELECT business_id, regexp_replace(city, '^\s+|\s+$', '', 'g') AS city
    FROM (SELECT DISTINCT ON (business_id) business_id, city FROM businesses)
    WHERE city IS NOT NULL AND regexp_replace(city, '^\s+|\s+$', '', 'g') <> ''
),
r AS (
    SELECT b.city, u.is_elite, rv.stars
    FROM reviews rv JOIN u USING (user_id) JOIN b USING (business_id)
    WHERE rv.stars IS NOT NULL
),
c AS (
    SELECT city,
           CAST(count(*) FILTER (WHERE is_elite) AS BIGINT) AS elite_reviews,
           sum(stars) FILTER (WHERE is_elite) / count(*) FILTER (WHERE is_elite) AS elite_avg_stars,
           CAST(count(*) FILTER (WHERE NOT is_elite) AS BIGINT) AS other_reviews,
           sum(stars) FILTER (WHERE NOT is_elite) / count(*) FILTER (WHERE NOT is_elite) AS other_avg_stars
    FROM r GROUP BY city
)
SELECT *, elite_avg_stars - other_avg_stars AS gap FROM c
