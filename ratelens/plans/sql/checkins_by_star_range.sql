-- Total check-in tokens and rated businesses per half-star band.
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
SELECT printf('%.1f - %.1f', floor(b.stars * 2 + 0.5) / 2, floor(b.stars * 2 + 0.5) / 2 + 0.5) AS star_range,
       CAST(any_value(floor(b.stars * 2 + 0.5) / 2) AS DOUBLE) AS range_low,
       CAST(sum(coalesce(c.n, 0)) AS BIGINT) AS total_checkins,
       CAST(count(*) AS BIGINT) AS businesses
FROM b LEFT JOIN c USING (business_id)
GROUP BY 1
