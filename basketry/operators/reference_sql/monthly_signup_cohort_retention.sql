, buyers AS (
    SELECT c.customer_id, c.signup_date, count(p.order_id) > 0 AS bought,
           list_distinct(list(datediff('month', c.signup_date, p.order_date))) AS months_after
    FROM customers c LEFT JOIN purchase_lines p USING (customer_id)
    GROUP BY c.customer_id, c.signup_date
)
SELECT strftime(signup_date, '%Y-%m') AS cohort_month, count(*) AS cohort_size,
       avg(list_contains(months_after, 1)::INT) AS retention_m1,
       avg(list_contains(months_after, 3)::INT) AS retention_m3,
       avg(list_contains(months_after, 6)::INT) AS retention_m6
FROM buyers GROUP BY ALL HAVING bool_or(bought) ORDER BY cohort_month LIMIT 18
