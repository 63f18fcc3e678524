, @@daily@@
SELECT date, split FROM split ORDER BY date
