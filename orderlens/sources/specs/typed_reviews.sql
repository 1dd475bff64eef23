-- The reviews with the time of their answer, if it is one.
SELECT review.*, read_as AS answered_at
FROM raw_order_reviews AS review
LEFT JOIN valid_times ON time_text = review_answer_timestamp
