WITH r AS (SELECT DISTINCT order_id, review_id, review_score FROM reviews WHERE review_score IS NOT NULL),
s AS (SELECT review_score, count(*) AS reviews FROM r GROUP BY 1)
SELECT CAST(review_score AS INTEGER) AS review_score, CAST(reviews AS BIGINT) AS reviews, reviews::DOUBLE / sum(reviews) OVER () AS share FROM s
