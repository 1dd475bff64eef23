-- The delivered orders with all their measures.
SELECT * FROM fact_orders WHERE order_status = 'delivered'
