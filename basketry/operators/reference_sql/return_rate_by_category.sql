SELECT category,
       count(*) FILTER (WHERE NOT is_return)::BIGINT AS purchase_lines,
       count(*) FILTER (WHERE is_return)::BIGINT AS return_lines,
       coalesce(sum(quantity) FILTER (WHERE NOT is_return), 0)::BIGINT AS purchase_units,
       coalesce(sum(quantity) FILTER (WHERE is_return), 0)::BIGINT AS returned_units,
       CASE WHEN count(*) FILTER (WHERE NOT is_return) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE is_return) / count(*) FILTER (WHERE NOT is_return) END
           AS return_line_rate
FROM clean_lines GROUP BY category
