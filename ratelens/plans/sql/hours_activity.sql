-- Per business with hours: weekly hours (signed), rated reviews (stars >= 0) and their mean.
WITH h AS (
    SELECT business_id,
           CASE WHEN hours IS NOT NULL THEN coalesce(list_sum(list_transform(map_values(hours),
            lambda v: coalesce(CASE WHEN len(string_split(v, '-')) = 2 THEN (CASE WHEN len(string_split(string_split(v, '-')[2], ':')) >= 2
                 THEN TRY_CAST(string_split(string_split(v, '-')[2], ':')[1] AS INTEGER) * 60 + TRY_CAST(string_split(string_split(v, '-')[2], ':')[2] AS INTEGER) END) - (CASE WHEN len(string_split(string_split(v, '-')[1], ':')) >= 2
                 THEN TRY_CAST(string_split(string_split(v, '-')[1], ':')[1] AS INTEGER) * 60 + TRY_CAST(string_split(string_split(v, '-')[1], ':')[2] AS INTEGER) END) END, 0))), 0) / 60.0 END AS total_hours
    FROM (SELECT DISTINCT ON (business_id) business_id, hours FROM businesses WHERE hours IS NOT NULL)
),
r AS (
    SELECT business_id, count(*) AS n, sum(stars) AS s
    FROM reviews WHERE stars IS NOT NULL AND stars >= 0 GROUP BY business_id
),
activity AS (
    SELECT h.business_id, h.total_hours,
           CAST(coalesce(r.n, 0) AS BIGINT) AS review_count,
           coalesce(r.s / r.n, 0.0) AS avg_stars
    FROM h LEFT JOIN r USING (business_id)
),
bucketed AS (
    SELECT *, CASE WHEN total_hours < 40 THEN 'low_hours' WHEN total_hours < 80 THEN 'medium_hours'
                   ELSE 'high_hours' END AS hours_bucket
    FROM activity
)
SELECT business_id, total_hours, review_count, avg_stars FROM activity
