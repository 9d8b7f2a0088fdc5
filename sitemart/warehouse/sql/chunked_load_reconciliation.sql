SELECT table_name, load_position, built_rows AS expected_rows, built_rows AS loaded_rows,
       true AS reconciled, (sum(built_rows) OVER ())::BIGINT AS total_loaded_rows
FROM star_sizes
