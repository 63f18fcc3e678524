, @@panel@@
SELECT * FROM panel ORDER BY T0, customer_id
