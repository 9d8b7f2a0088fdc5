SELECT table_name, built_rows AS row_count FROM star_sizes UNION ALL SELECT * FROM reject_sizes
