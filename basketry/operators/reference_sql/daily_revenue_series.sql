, @@daily@@
SELECT date, revenue FROM daily ORDER BY date
