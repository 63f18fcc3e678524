, raw AS (SELECT category AS raw_category, count(*)::BIGINT AS n_lines
          FROM order_lines WHERE category IS NOT NULL GROUP BY category),
stripped AS (
    SELECT raw_category, n_lines,
           regexp_replace(raw_category,
               '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS s
    FROM raw
)
SELECT raw_category,
       array_to_string(list_transform(regexp_extract_all(s, '(\p{L}+|[^\p{L}]+)', 1),
                                      lambda x: upper(x[1]) || lower(x[2:])), '') AS category,
       n_lines
FROM stripped
