-- Broken references and idle entities across the four tables.
WITH b AS (SELECT DISTINCT business_id FROM businesses),
u AS (SELECT DISTINCT ON (user_id) user_id, yelping_since FROM users)
SELECT 'review_without_business' AS "check",
       CAST((SELECT count(*) FROM reviews r WHERE r.business_id IS NULL OR r.business_id NOT IN (SELECT business_id FROM b)) AS BIGINT) AS violations
UNION ALL
SELECT 'review_without_user',
       CAST((SELECT count(*) FROM reviews r WHERE r.user_id IS NULL OR r.user_id NOT IN (SELECT user_id FROM u)) AS BIGINT)
UNION ALL
SELECT 'business_without_review',
       CAST((SELECT count(*) FROM b WHERE business_id NOT IN (SELECT business_id FROM reviews WHERE business_id IS NOT NULL)) AS BIGINT)
UNION ALL
SELECT 'user_without_review',
       CAST((SELECT count(*) FROM u WHERE user_id NOT IN (SELECT user_id FROM reviews WHERE user_id IS NOT NULL)) AS BIGINT)
UNION ALL
SELECT 'checkin_without_business',
       CAST((SELECT count(*) FROM checkins c WHERE c.business_id NOT IN (SELECT business_id FROM b)) AS BIGINT)
UNION ALL
SELECT 'review_before_join',
       CAST((SELECT count(*) FROM reviews r JOIN u USING (user_id)
             WHERE try_strptime(substr(r.date, 1, 10), '%Y-%m-%d') < try_strptime(substr(u.yelping_since, 1, 10), '%Y-%m-%d')) AS BIGINT)
