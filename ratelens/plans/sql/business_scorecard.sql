-- One profile row per business: hours, ratings, five-star share, sentiment and visits.
WITH b AS (SELECT DISTINCT ON (business_id) business_id, name, city, state, hours FROM businesses),
r AS (
    SELECT business_id, count(stars) AS n, avg(stars) AS a,
           count(*) FILTER (WHERE floor(stars) = 5) AS fives,
           sum(coalesce(
        len(list_filter(string_split_regex(lower(text), '[^a-z0-9_]+'), lambda t: t IN ('good', 'great', 'excellent', 'amazing', 'love')))
      - len(list_filter(string_split_regex(lower(text), '[^a-z0-9_]+'), lambda t: t IN ('bad', 'terrible', 'awful', 'worst', 'hate'))), 0)) AS sentiment
    FROM reviews GROUP BY business_id
),
v AS (
    SELECT business_id, sum(coalesce(len(list_filter(string_split(date, ','), lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g') <> '')), 0)) AS visits FROM checkins GROUP BY business_id
)
SELECT b.business_id, b.name, b.city, b.state,
       CASE WHEN hours IS NOT NULL THEN coalesce(list_sum(list_transform(map_values(hours),
            lambda v: coalesce(CASE WHEN len(string_split(v, '-')) = 2 THEN (CASE WHEN len(string_split(string_split(v, '-')[2], ':')) >= 2
                 THEN TRY_CAST(string_split(string_split(v, '-')[2], ':')[1] AS INTEGER) * 60 + TRY_CAST(string_split(string_split(v, '-')[2], ':')[2] AS INTEGER) END) - (CASE WHEN len(string_split(string_split(v, '-')[1], ':')) >= 2
                 THEN TRY_CAST(string_split(string_split(v, '-')[1], ':')[1] AS INTEGER) * 60 + TRY_CAST(string_split(string_split(v, '-')[1], ':')[2] AS INTEGER) END) END, 0))), 0) / 60.0 END AS weekly_hours,
       CAST(coalesce(r.n, 0) AS BIGINT) AS review_count,
       r.a AS avg_stars,
       CAST(r.fives AS DOUBLE) / nullif(r.n, 0) AS five_star_share,
       CAST(coalesce(r.sentiment, 0) AS BIGINT) AS net_sentiment,
       CAST(coalesce(v.visits, 0) AS BIGINT) AS visits
FROM b LEFT JOIN r USING (business_id) LEFT JOIN v USING (business_id)
