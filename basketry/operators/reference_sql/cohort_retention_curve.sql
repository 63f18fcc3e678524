, cohort AS (SELECT customer_id, signup_date, strftime(signup_date, '%Y-%m') AS cohort_month FROM customers),
sizes AS (SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM cohort GROUP BY cohort_month),
k AS (
    SELECT DISTINCT p.customer_id, c.cohort_month,
           (year(p.order_date) - year(c.signup_date)) * 12 + (month(p.order_date) - month(c.signup_date)) AS k
    FROM purchase_lines p JOIN cohort c ON p.customer_id = c.customer_id
),
grid AS (SELECT s.cohort_month, s.cohort_size, o.k FROM sizes s, range(0, 13) o(k))
SELECT g.cohort_month, g.k::INTEGER AS month_offset, g.cohort_size,
       (SELECT count(*) FROM k WHERE k.cohort_month = g.cohort_month AND k.k = g.k)::BIGINT AS buyers,
       (SELECT count(*) FROM k WHERE k.cohort_month = g.cohort_month AND k.k = g.k) / g.cohort_size AS retention
FROM grid g ORDER BY g.cohort_month, month_offset
