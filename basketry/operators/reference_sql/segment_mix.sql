, @@stand_in_segments@@
SELECT segment, count(*)::BIGINT AS count, count(*) / sum(count(*)) OVER () AS share
FROM segmented GROUP BY segment ORDER BY count DESC, segment
