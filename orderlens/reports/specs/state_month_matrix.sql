SELECT state,
       sum(revenue) FILTER (WHERE order_month = '2016-09')::DOUBLE AS m_2016_09,
       sum(revenue) FILTER (WHERE order_month = '2016-10')::DOUBLE AS m_2016_10,
       sum(revenue) FILTER (WHERE order_month = '2016-11')::DOUBLE AS m_2016_11,
       sum(revenue) FILTER (WHERE order_month = '2016-12')::DOUBLE AS m_2016_12,
       sum(revenue) FILTER (WHERE order_month = '2017-01')::DOUBLE AS m_2017_01,
       sum(revenue) FILTER (WHERE order_month = '2017-02')::DOUBLE AS m_2017_02,
       sum(revenue) FILTER (WHERE order_month = '2017-03')::DOUBLE AS m_2017_03,
       sum(revenue) FILTER (WHERE order_month = '2017-04')::DOUBLE AS m_2017_04,
       sum(revenue) FILTER (WHERE order_month = '2017-05')::DOUBLE AS m_2017_05,
       sum(revenue) FILTER (WHERE order_month = '2017-06')::DOUBLE AS m_2017_06,
       sum(revenue) FILTER (WHERE order_month = '2017-07')::DOUBLE AS m_2017_07,
       sum(revenue) FILTER (WHERE order_month = '2017-08')::DOUBLE AS m_2017_08,
       sum(revenue) FILTER (WHERE order_month = '2017-09')::DOUBLE AS m_2017_09,
       sum(revenue) FILTER (WHERE order_month = '2017-10')::DOUBLE AS m_2017_10,
       sum(revenue) FILTER (WHERE order_month = '2017-11')::DOUBLE AS m_2017_11,
       sum(revenue) FILTER (WHERE order_month = '2017-12')::DOUBLE AS m_2017_12,
       sum(revenue) FILTER (WHERE order_month = '2018-01')::DOUBLE AS m_2018_01,
       sum(revenue) FILTER (WHERE order_month = '2018-02')::DOUBLE AS m_2018_02,
       sum(revenue) FILTER (WHERE order_month = '2018-03')::DOUBLE AS m_2018_03,
       sum(revenue) FILTER (WHERE order_month = '2018-04')::DOUBLE AS m_2018_04,
       sum(revenue) FILTER (WHERE order_month = '2018-05')::DOUBLE AS m_2018_05,
       sum(revenue) FILTER (WHERE order_month = '2018-06')::DOUBLE AS m_2018_06,
       sum(revenue) FILTER (WHERE order_month = '2018-07')::DOUBLE AS m_2018_07,
       sum(revenue) FILTER (WHERE order_month = '2018-08')::DOUBLE AS m_2018_08,
       sum(revenue) FILTER (WHERE order_month = '2018-09')::DOUBLE AS m_2018_09,
       sum(revenue) FILTER (WHERE order_month NOT BETWEEN '2016-09' AND '2018-09')::DOUBLE AS other_months,
       sum(revenue)::DOUBLE AS total
FROM state_orders
WHERE order_month IS NOT NULL
GROUP BY 1
