SELECT source_name, column_name,
       count() FILTER (is_oversized) AS all_violations,
       count() FILTER (is_oversized AND kept) AS kept_violations,
       kept_violations > 0 AS blocks,
       max(text_length)::INTEGER AS longest_text
FROM cell_faults
WHERE max_length IS NOT NULL OR digits IS NOT NULL
GROUP BY source_name, column_name
