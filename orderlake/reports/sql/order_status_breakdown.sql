SELECT order_status, count(*) AS orders,
       (SELECT nullif(count(*), 0) FROM dated_sales WHERE live) AS order_count_measure
FROM fact_sales
GROUP BY order_status
