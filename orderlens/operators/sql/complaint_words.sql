WITH messages AS (
    SELECT DISTINCT order_id, review_id, review_score,
           list_distinct(regexp_extract_all(lower(nfc_normalize(review_comment_message)), '\p{L}[\p{L}\p{M}]*')) AS words
    FROM order_reviews WHERE review_score IN (1, 5) AND review_comment_message IS NOT NULL
), totals AS (
    SELECT count(*) FILTER (WHERE review_score = 1) AS n1, count(*) FILTER (WHERE review_score = 5) AS n5 FROM messages WHERE len(words) > 0
), counts AS (
    SELECT word, count(*) FILTER (WHERE review_score = 1) AS low, count(*) FILTER (WHERE review_score = 5) AS high
    FROM (SELECT review_score, unnest(words) AS word FROM messages) GROUP BY word
)
SELECT word, low, high, ((low + 0.5) / (n1 - low + 0.5)) / ((high + 0.5) / (n5 - high + 0.5)) AS odds_ratio FROM counts, totals
