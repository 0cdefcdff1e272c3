WITH r AS (
  SELECT DISTINCT review_id, order_id, review_score, review_comment_title AS title, review_comment_message AS message
  FROM reviews WHERE review_score IS NOT NULL
),
w AS (
  SELECT DISTINCT review_id, order_id, review_score,
         lower(unnest(regexp_extract_all(coalesce(title, ''), '\p{L}[\p{L}\p{M}]*') || regexp_extract_all(coalesce(message, ''), '\p{L}[\p{L}\p{M}]*'))) AS word
  FROM r
),
c AS (SELECT word, count(*) AS reviews, count(*) FILTER (WHERE review_score <= 2) AS low_reviews FROM w GROUP BY word)
SELECT word, reviews, low_reviews, low_reviews::DOUBLE / reviews AS low_share,
       low_reviews::DOUBLE / reviews / nullif((SELECT avg((review_score <= 2)::INT::DOUBLE) FROM r), 0) AS lift
FROM c
