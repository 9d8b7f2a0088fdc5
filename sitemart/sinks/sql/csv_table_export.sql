SELECT table_name AS export_name, built_rows, built_rows AS exported_rows, 0::BIGINT AS altered_rows
FROM star_sizes
