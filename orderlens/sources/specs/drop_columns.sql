-- The header names that the drops of each known source must have.
SELECT * FROM (VALUES
    ('order_reviews', ['review_id', 'order_id', 'review_score', 'review_comment_message',
                       'review_creation_date', 'review_answer_timestamp']),
    ('order_payments', ['order_id', 'payment_type', 'payment_installments', 'payment_value']),
    ('customers', ['customer_id', 'customer_unique_id', 'customer_zip_code_prefix', 'customer_city', 'customer_state'])
) AS required(source_name, names)
