SELECT source_name, column_name,
       count(kept) AS row_count,
       count() FILTER (is_oversized IS NOT TRUE AND round(number, places) <> number)
         AS rounded_rows,
       count() FILTER (is_oversized) AS lost_rows
FROM (SELECT * REPLACE (if(kept, kept, NULL) AS kept, if(kept, number, NULL) AS number,
                        kept AND is_oversized AS is_oversized)
      FROM cell_faults)
WHERE digits IS NOT NULL
GROUP BY source_name, column_name
