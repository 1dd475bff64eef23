-- The typed records of the payment drops.
SELECT file_name, position, record['order_id'] AS order_id, record['payment_type'] AS payment_type,
       try_cast(regexp_extract(record['payment_installments'], '^\s*([+-]?\d+)(\.0+)?\s*$',
           1) AS BIGINT) AS payment_installments,
       try_cast(record['payment_value'] AS DECIMAL(18, 2)) AS payment_value
FROM accepted_records
WHERE source_name = 'order_payments'
