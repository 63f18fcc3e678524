, @@stand_in_segments@@
SELECT customer_id, monetary, frequency, segment, recency_days, value_tier, region FROM segmented
