WITH quarters AS (
    SELECT state, date_trunc('quarter', order_date) AS start, sum(revenue) AS takings
    FROM state_orders
    WHERE order_date IS NOT NULL
    GROUP BY 1, 2
), growth AS (
    SELECT this.state, year(this.start) || '-Q' || quarter(this.start) AS quarter, this.takings::DOUBLE AS revenue,
           earlier.takings::DOUBLE AS previous_revenue,
           (10000 * (this.takings - earlier.takings))::DOUBLE / nullif(100 * earlier.takings, 0)::DOUBLE AS growth_pct
    FROM quarters AS this
    LEFT JOIN quarters AS earlier
        ON earlier.state IS NOT DISTINCT FROM this.state AND earlier.start = this.start - INTERVAL 3 MONTH
)
SELECT *, CASE WHEN growth_pct IS NOT NULL THEN 1 + (
           SELECT count() FROM growth AS other WHERE other.quarter = growth.quarter
               AND other.growth_pct > growth.growth_pct
       ) END AS growth_rank
FROM growth
