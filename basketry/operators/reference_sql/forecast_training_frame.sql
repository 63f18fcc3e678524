, @@daily@@
SELECT * FROM frame ORDER BY date
