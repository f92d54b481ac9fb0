-- One row per review_id; repeated rows are exact copies.
SELECT DISTINCT ON (review_id) review_id, user_id, business_id, stars, useful, funny, cool, text, date
FROM reviews
