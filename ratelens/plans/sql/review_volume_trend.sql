-- Per business and review year: volume, rating, and change against the previous calendar year.
WITH y AS (
    SELECT business_id, CAST(substr(date, 1, 4) AS INTEGER) AS year,
           count(*) AS reviews, count(stars) AS rated, avg(stars) AS avg_stars
    FROM reviews
    WHERE business_id IS NOT NULL AND regexp_full_match(substr(date, 1, 4), '\d{4}')
    GROUP BY 1, 2
)
SELECT a.business_id, a.year, CAST(a.reviews AS BIGINT) AS reviews, CAST(a.rated AS BIGINT) AS rated, a.avg_stars,
       CAST(a.reviews - coalesce(b.reviews, 0) AS BIGINT) AS reviews_change
FROM y a LEFT JOIN y b ON a.business_id = b.business_id AND b.year = a.year - 1
