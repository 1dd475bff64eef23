SELECT * FROM v_order_funnel
