, @@daily@@
SELECT s.date, s.revenue, d.revenue AS naive_forecast
FROM split s JOIN daily d ON d.date = s.date - 7 WHERE s.split = 'test' ORDER BY s.date
