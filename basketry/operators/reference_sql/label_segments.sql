, @@stand_in_segments@@
SELECT cluster, customers, segment FROM names ORDER BY cluster
