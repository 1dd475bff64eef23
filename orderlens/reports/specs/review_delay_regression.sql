SELECT state, count() AS orders,
       CASE WHEN count(DISTINCT delivery_days) > 1 THEN regr_slope(review_score, delivery_days) END AS slope,
       CASE WHEN count(DISTINCT delivery_days) > 1 THEN regr_intercept(review_score, delivery_days) END AS intercept,
       CASE WHEN count(DISTINCT delivery_days) > 1 AND count(DISTINCT review_score) > 1
            THEN corr(review_score, delivery_days) END AS correlation
FROM state_orders
WHERE delivery_days IS NOT NULL AND review_score IS NOT NULL
GROUP BY 1
