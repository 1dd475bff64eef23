WITH texts AS (
    SELECT file_name, record['review_id'] AS review_id, record['order_id'] AS order_id,
           try_cast(regexp_extract(record['review_score'], '^\s*([+-]?\d+)(\.0+)?\s*$', 1) AS BIGINT) AS review_score,
           record['review_comment_message'] AS review_comment_message,
           record['review_creation_date'] AS review_creation_date,
           record['review_answer_timestamp'] AS review_answer_timestamp
    FROM accepted_records
    WHERE source_name = 'order_reviews'
)
SELECT file_name, review_id, order_id, review_score, review_comment_message,
       CASE WHEN strftime(try_strptime(COLUMNS('_(date|timestamp)$'), '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                 = COLUMNS('_(date|timestamp)$')
            THEN try_strptime(COLUMNS('_(date|timestamp)$'), '%Y-%m-%d %H:%M:%S') END
FROM texts
