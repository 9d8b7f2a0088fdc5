SELECT (row_number() OVER (ORDER BY contractor_id NULLS LAST))::INTEGER AS contractor_key,
       contractor_id, contractor_name, specialization, cidb_grade,
       TRY_CAST(safety_rating::VARCHAR AS DECIMAL(5,2)) AS safety_rating
FROM judged_contractors
WHERE kept
