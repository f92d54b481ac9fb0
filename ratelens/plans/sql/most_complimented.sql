-- The ten users with the most hot, more and profile compliments.
WITH u AS (SELECT DISTINCT ON (user_id) * FROM users),
w AS (SELECT user_id, count(*) AS n FROM reviews GROUP BY user_id),
ue AS (
    SELECT u.user_id, coalesce(u.name, 'unknown') AS user_name,
           CAST(coalesce(w.n, 0) AS BIGINT) AS total_reviews,
           CAST(coalesce(u.compliment_hot, 0) AS BIGINT) AS compliment_hot,
           CAST(coalesce(u.compliment_more, 0) AS BIGINT) AS compliment_more,
           CAST(coalesce(u.compliment_profile, 0) AS BIGINT) AS compliment_profile
    FROM u LEFT JOIN w USING (user_id)
)
SELECT CAST(row_number() OVER (ORDER BY compliment_hot + compliment_more + compliment_profile DESC, user_id ASC) AS INTEGER) AS rank,
       user_id, user_name, compliment_hot + compliment_more + compliment_profile AS total_compliments
FROM ue ORDER BY total_compliments DESC, user_id ASC LIMIT 10
