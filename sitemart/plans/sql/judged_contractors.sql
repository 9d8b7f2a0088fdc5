-- Every contractor row, cleaned, and whether it is kept.
SELECT * REPLACE (if(isnan(safety_rating), NULL, safety_rating) AS safety_rating),
       src_order = max(src_order) OVER (PARTITION BY contractor_id) AS kept
FROM contractors
