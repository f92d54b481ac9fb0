-- The ten best-rated markets with more than 100 reviews.
WITH b AS (
    SELECT business_id,
           regexp_replace(city, '^\s+|\s+$', '', 'g') AS city,
           CASE WHEN state IS NULL OR regexp_replace(state, '^\s+|\s+$', '', 'g') = '' THEN 'UnknownState'
                ELSE regexp_replace(state, '^\s+|\s+$', '', 'g') END AS state
    FROM (SELECT DISTINCT ON (business_id) business_id, city, state FROM businesses)
    WHERE city IS NOT NULL
      AND regexp_replace(city, '^\s+|\s+$', '', 'g') NOT IN ('', 'UnknownCity')
),
r AS (
    SELECT business_id, count(*) AS n, sum(stars) AS s FROM reviews WHERE stars IS NOT NULL GROUP BY business_id
),
c AS (
    SELECT business_id, sum(coalesce(len(list_filter(string_split(date, ','), lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g') <> '')), 0)) AS v FROM checkins GROUP BY business_id
),
activity AS (
    SELECT b.business_id, b.city, b.state,
           CAST(coalesce(r.n, 0) AS BIGINT) AS review_count,
           CAST(round(coalesce(r.s, 0), 1) AS DOUBLE) AS sum_stars,
           CAST(coalesce(c.v, 0) AS BIGINT) AS checkin_count
    FROM b LEFT JOIN r USING (business_id) LEFT JOIN c USING (business_id)
),
markets AS (
    SELECT city, state,
           CAST(count(*) AS BIGINT) AS total_businesses,
           CAST(sum(review_count) AS BIGINT) AS total_reviews,
           CASE WHEN sum(review_count) = 0 THEN 0.0
                ELSE sign(sum(CAST(round(sum_stars * 10) AS BIGINT)))
                     * ((20 * abs(sum(CAST(round(sum_stars * 10) AS BIGINT))) + sum(review_count))
                        // (2 * sum(review_count))) / 100.0 END AS avg_stars,
           CAST(sum(checkin_count) AS BIGINT) AS total_checkins
    FROM activity GROUP BY city, state
)
SELECT CAST(row_number() OVER (ORDER BY avg_stars DESC, city ASC, state ASC) AS INTEGER) AS rank,
       city, state, total_businesses, total_reviews, CAST(avg_stars AS DOUBLE) AS avg_stars, total_checkins
FROM markets WHERE total_reviews > 100
ORDER BY avg_stars DESC, city ASC, state ASC
LIMIT 10
