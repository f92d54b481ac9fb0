-- Per (trimmed city, yyyy-MM): reviews, rated reviews and mean rating.
WITH b AS (
    SELECT business_id, regexp_replace(city, '^\s+|\s+$', '', 'g') AS city
    FROM (SELECT DISTINCT ON (business_id) business_id, city FROM businesses)
    WHERE city IS NOT NULL AND regexp_replace(city, '^\s+|\s+$', '', 'g') <> ''
)
SELECT b.city, substr(r.date, 1, 7) AS month,
       CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(r.stars) AS BIGINT) AS rated,
       avg(r.stars) AS avg_stars
FROM reviews r JOIN b USING (business_id)
WHERE regexp_full_match(substr(r.date, 1, 7), '\d{4}-\d{2}')
GROUP BY 1, 2
