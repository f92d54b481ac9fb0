-- Per rated business: half-star band and check-in tokens summed over its check-in rows.
WITH b AS (
    SELECT DISTINCT ON (business_id) business_id, stars
    FROM businesses WHERE stars IS NOT NULL
),
c AS (
    SELECT business_id,
           sum(CASE WHEN date IS NULL OR regexp_full_match(date, ',+') THEN 0
                    ELSE len(string_split(regexp_replace(date, ',+$', ''), ',')) END) AS n
    FROM checkins GROUP BY business_id
)
SELECT b.business_id,
       printf('%.1f - %.1f', floor(b.stars * 2 + 0.5) / 2, floor(b.stars * 2 + 0.5) / 2 + 0.5) AS star_range,
       CAST(coalesce(c.n, 0) AS BIGINT) AS checkin_count
FROM b LEFT JOIN c USING (business_id)
