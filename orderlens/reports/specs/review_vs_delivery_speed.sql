SELECT state, orders, avg_delivery_days, avg_review_score, avg_delivery_days < 10 AS under_cutoff
       FROM v_revenue_by_state
