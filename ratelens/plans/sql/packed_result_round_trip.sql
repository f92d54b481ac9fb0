-- Star counts (floored levels 1..5) per business; full outer join with named businesses.
WITH named AS (
    SELECT DISTINCT ON (business_id) business_id, name FROM businesses WHERE name IS NOT NULL
),
counts AS (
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
    FROM named n FULL OUTER JOIN counts c ON n.business_id = c.business_id
)
SELECT * FROM dist
