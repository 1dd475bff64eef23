-- The delivered orders with a purchase time and a buyer.
SELECT * FROM state_orders WHERE order_date IS NOT NULL AND customer_unique_id IS NOT NULL
