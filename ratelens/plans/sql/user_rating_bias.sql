-- Per reviewer: rated reviews and mean deviation from the reviewed business's mean rating.
WITH b AS (SELECT DISTINCT business_id FROM businesses),
r AS (
    SELECT rv.user_id, rv.business_id, rv.stars
    FROM reviews rv JOIN b USING (business_id)
    WHERE rv.stars IS NOT NULL AND rv.user_id IS NOT NULL
),
m AS (SELECT business_id, avg(stars) AS mean FROM r GROUP BY business_id)
SELECT r.user_id, CAST(count(*) AS BIGINT) AS rated_reviews, avg(r.stars - m.mean) AS mean_deviation
FROM r JOIN m USING (business_id)
GROUP BY r.user_id
