-- Star counts per market, from the markets, their businesses and the businesses' star counts.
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
),
named AS (
    SELECT DISTINCT ON (business_id) business_id, name FROM businesses WHERE name IS NOT NULL
),
star_counts AS (
    SELECT business_id,
           count(*) FILTER (WHERE floor(stars) = 1) AS c1,
           count(*) FILTER (WHERE floor(stars) = 2) AS c2,
           count(*) FILTER (WHERE floor(stars) = 3) AS c3,
           count(*) FILTER (WHERE floor(stars) = 4) AS c4,
           count(*) FILTER (WHERE floor(stars) = 5) AS c5
    FROM reviews WHERE stars IS NOT NULL GROUP BY business_id
),
dist AS (
    SELECT coalesce(n.business_id, c.business_id) AS business_id,
           coalesce(replace(n.name, ',', ' '), 'UNKNOWN') AS business_name,
           CAST(coalesce(c.c1, 0) AS BIGINT) AS count_1star,
           CAST(coalesce(c.c2, 0) AS BIGINT) AS count_2star,
           CAST(coalesce(c.c3, 0) AS BIGINT) AS count_3star,
           CAST(coalesce(c.c4, 0) AS BIGINT) AS count_4star,
           CAST(coalesce(c.c5, 0) AS BIGINT) AS count_5star
    FROM named n FULL OUTER JOIN star_counts c ON n.business_id = c.business_id
)
SELECT m.city, m.state,
       CAST(coalesce(sum(count_1star), 0) AS BIGINT) AS count_1star, CAST(coalesce(sum(count_2star), 0) AS BIGINT) AS count_2star,
       CAST(coalesce(sum(count_3star), 0) AS BIGINT) AS count_3star, CAST(coalesce(sum(count_4star), 0) AS BIGINT) AS count_4star,
       CAST(coalesce(sum(count_5star), 0) AS BIGINT) AS count_5star,
       sum(count_5star) / nullif(sum(count_1star + count_2star + count_3star + count_4star + count_5star), 0) AS five_star_share
FROM markets m LEFT JOIN activity a USING (city, state) LEFT JOIN dist d ON d.business_id = a.business_id
GROUP BY ALL
