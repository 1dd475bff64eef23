SELECT order_month, count() AS orders, count() FILTER (WHERE delivered_late) AS late_orders FROM timed_orders GROUP BY 1
