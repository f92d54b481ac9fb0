-- Users, their reviews and mean reviews per user.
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
SELECT CAST(count(*) AS BIGINT) AS total_users, CAST(coalesce(sum(total_reviews), 0) AS BIGINT) AS total_reviews,
       coalesce(sum(total_reviews) / nullif(count(*), 0), 0.0) AS avg_reviews_per_user
FROM ue
