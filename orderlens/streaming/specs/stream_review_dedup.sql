SELECT answered_at::DATE AS answer_date, count() AS reviews, count() FILTER (WHERE review_score <= 2) AS low_reviews,
       mean(review_score) AS avg_score
FROM (SELECT DISTINCT * FROM typed_reviews)
GROUP BY 1
